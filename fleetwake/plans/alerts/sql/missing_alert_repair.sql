-- uses: clean_events, published_alerts
SELECT DISTINCT ON (due_id) rover_id AS record_key, due_id AS alert_id, due_type AS alert_type, event_id, rover_id,
    date_trunc('millisecond', event_time) AS event_time,
    latitude, longitude, air_quality_index, air_quality_raw, battery_percent
FROM (
    SELECT *,
        CASE WHEN air_quality_index >= 100 THEN 'HIGH_AIR_POLLUTION' WHEN battery_percent <= 20 THEN 'LOW_BATTERY' END
            AS due_type,
        event_id || ':' || due_type AS due_id
    FROM clean_events
)
WHERE due_id IS NOT NULL AND due_id NOT IN (SELECT alert_id FROM published_alerts WHERE alert_id IS NOT NULL)
ORDER BY msg_time, partition_id, msg_offset
