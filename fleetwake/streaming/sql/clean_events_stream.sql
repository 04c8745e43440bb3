-- uses: raw_messages
WITH records AS (
    SELECT event_id, rover_id, date_trunc('millisecond', event_time) AS event_time, latitude, longitude,
        heading_degrees, speed_meters_per_second, air_quality_index, air_quality_raw, battery_percent, is_alive,
        event_type, sequence_no
    FROM raw_messages
    WHERE event_id IS NOT NULL
)
SELECT rover_id AS record_key, *, len(json_keys(json_merge_patch('{}', to_json(records))))::INT AS field_count
FROM records
