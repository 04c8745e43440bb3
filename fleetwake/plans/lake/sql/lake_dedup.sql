SELECT event_id, kafka_timestamp, rover_id, event_time, air_quality_index, battery_percent,
    count(*) OVER same_id AS copies,
    count(DISTINCT json_text) OVER same_id > 1 AS has_conflict
FROM telemetry_lake
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY kafka_timestamp, json_text) = 1
