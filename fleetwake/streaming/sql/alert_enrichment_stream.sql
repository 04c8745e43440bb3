-- uses: published_alerts, clean_events
SELECT DISTINCT ON (a.partition_id, a.msg_offset) a.partition_id, a.msg_offset, a.alert_id,
    c.event_id IS NOT NULL AS is_matched, c.heading_degrees, c.speed_meters_per_second, c.is_alive, c.sequence_no
FROM published_alerts a
LEFT JOIN clean_events c
    ON c.event_id = a.event_id AND c.event_id != '' AND abs(epoch_us(c.msg_time) - epoch_us(a.msg_time)) <= 300000000
ORDER BY c.msg_time, c.partition_id, c.msg_offset
