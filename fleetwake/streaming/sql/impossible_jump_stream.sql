-- uses: rover_reports
WITH accepted AS (
    SELECT * FROM rover_reports
    WHERE speed_meters_per_second IS NOT NULL AND heading_degrees IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY rover_id ORDER BY msg_time, partition_id, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), compared AS (
    SELECT *, lag(event_id) OVER track AS previous_event_id,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER track) / 1e6 AS dt,
        (latitude - lag(latitude) OVER track) * 111320
            - speed_meters_per_second * dt * cos(radians(heading_degrees)) AS north,
        (longitude - lag(longitude) OVER track) * 111320 * cos(radians(latitude))
            - speed_meters_per_second * dt * sin(radians(heading_degrees)) AS east
    FROM accepted
    WINDOW track AS (PARTITION BY rover_id ORDER BY event_time)
)
SELECT rover_id, event_time, event_id, previous_event_id, dt AS elapsed_seconds, sqrt(north ^ 2 + east ^ 2) AS miss_m
FROM compared
WHERE dt <= 30 AND miss_m > 7 * dt + 25
