SELECT rover_id AS record_key,
    row_number() OVER (PARTITION BY rover_id ORDER BY lake.event_time NULLS LAST, kafka_timestamp, event_id) AS replay_position,
    event_id, rover_id, date_trunc('millisecond', event_time) AS event_time, latitude, longitude, heading_degrees,
    speed_meters_per_second, air_quality_index, air_quality_raw, battery_percent, is_alive, event_type, sequence_no
FROM telemetry_lake lake
WHERE event_date BETWEEN DATE '2025-03-05' AND DATE '2025-03-06'
