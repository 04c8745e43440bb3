-- The first arrival per rover and event time.
-- uses: timed_rows
SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows ORDER BY kafka_timestamp, event_id
