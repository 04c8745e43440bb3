-- The readings with a valid position, each beside its rover's previous one.
-- uses: timed_rows
SELECT *,
    lag(event_id) OVER track AS previous_event_id,
    lag(event_time) OVER track AS previous_time,
    lag(latitude) OVER track AS previous_latitude,
    lag(longitude) OVER track AS previous_longitude,
    (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS dt,
    sqrt(((latitude - previous_latitude) * 111320) ^ 2
        + ((longitude - previous_longitude) * 111320 * cos(radians(latitude))) ^ 2) AS meters
FROM (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY kafka_timestamp, event_id
)
WINDOW track AS (PARTITION BY rover_id ORDER BY event_time)
