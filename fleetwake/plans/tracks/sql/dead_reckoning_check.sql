-- uses: timed_rows
WITH series AS (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows
    WHERE heading_degrees IS NOT NULL AND speed_meters_per_second IS NOT NULL AND abs(latitude) < 90 AND abs(longitude) <= 180
    ORDER BY kafka_timestamp, event_id
), moves AS (
    SELECT *, lag(latitude) OVER track AS from_latitude, lag(longitude) OVER track AS from_longitude,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER track) / 1e6 AS dt,
        if(lag(is_alive) OVER track IS FALSE, 0, speed_meters_per_second * dt) AS d
    FROM series
    WINDOW track AS (PARTITION BY rover_id ORDER BY event_time)
)
SELECT rover_id, event_time, event_id,
    from_latitude + d * cos(radians(heading_degrees)) / 111320 AS expected_latitude,
    from_longitude + d * sin(radians(heading_degrees)) / (111320 * cos(radians(expected_latitude))) AS expected_longitude,
    sqrt(((latitude - expected_latitude) * 111320) ^ 2
        + ((longitude - expected_longitude) * 111320 * cos(radians(expected_latitude))) ^ 2) > 25 AS is_off_course
FROM moves
WHERE dt <= 30
