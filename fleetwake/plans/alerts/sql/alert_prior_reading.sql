-- uses: clean_events, published_alerts
SELECT DISTINCT ON (a.partition_id, a.msg_offset) a.partition_id, a.msg_offset, a.alert_id,
    c.event_id AS prior_event_id, c.event_time AS prior_time, c.air_quality_index AS prior_aqi,
    c.battery_percent AS prior_battery
FROM published_alerts a
LEFT JOIN clean_events c
    ON c.rover_id = a.rover_id AND epoch_us(a.event_time) - epoch_us(c.event_time) BETWEEN 1 AND 300000000
ORDER BY c.event_time DESC, c.msg_time, c.partition_id, c.msg_offset
