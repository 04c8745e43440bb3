-- uses: steps
WITH between_readings AS (
    SELECT *, unnest(range((epoch_us(previous_time) // 10000000 + 1) * 10000000, epoch_us(event_time), 10000000)) AS tick_us
    FROM steps
    WHERE dt <= 30
)
SELECT rover_id, event_time AS tick_time, latitude, longitude, false AS is_interpolated
FROM steps
WHERE epoch_us(event_time) % 10000000 = 0
UNION ALL
SELECT rover_id, to_timestamp(tick_us // 1000000),
    previous_latitude + (latitude - previous_latitude) * (tick_us - epoch_us(previous_time)) / 1e6 / dt,
    previous_longitude + (longitude - previous_longitude) * (tick_us - epoch_us(previous_time)) / 1e6 / dt,
    true
FROM between_readings
