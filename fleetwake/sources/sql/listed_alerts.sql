-- The readable alerts with absent numbers as 0, numbered from the last arrival.
-- uses: published_alerts
SELECT (row_number() OVER (ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) - 1)::INT AS list_index,
    alert_id, alert_type, event_id, rover_id, event_time,
    coalesce(latitude, 0) AS latitude,
    coalesce(longitude, 0) AS longitude,
    coalesce(air_quality_index, 0) AS air_quality_index,
    coalesce(air_quality_raw, 0) AS air_quality_raw,
    coalesce(battery_percent, 0) AS battery_percent,
    msg_time
FROM published_alerts
