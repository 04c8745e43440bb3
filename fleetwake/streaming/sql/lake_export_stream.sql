-- uses: raw_messages
SELECT decode(msg_key) AS kafka_key, msg_time AS kafka_timestamp, event_id, rover_id, event_time, latitude, longitude,
    heading_degrees, speed_meters_per_second, air_quality_index, air_quality_raw, battery_percent, is_alive,
    event_type, sequence_no, text AS json_text, event_time::DATE AS event_date
FROM raw_messages
WHERE event_id IS NOT NULL
