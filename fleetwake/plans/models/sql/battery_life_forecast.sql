-- uses: timed_rows
WITH series AS (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows
    WHERE battery_percent > 0 AND battery_percent <= 100
    ORDER BY kafka_timestamp, event_id
), flagged AS (
    SELECT *, coalesce(battery_percent > lag(battery_percent) OVER life
        OR epoch_us(event_time) - lag(epoch_us(event_time)) OVER life > 300000000, true) AS starts
    FROM series
    WINDOW life AS (PARTITION BY rover_id ORDER BY event_time)
), labelled AS (
    SELECT *, max(event_time) FILTER (starts) OVER (PARTITION BY rover_id ORDER BY event_time) AS start_time FROM flagged
)
SELECT rover_id, start_time, max(event_time) AS end_time, count(*) AS readings, min(battery_percent) AS last_battery,
    -regr_slope(battery_percent, (epoch_us(event_time) - epoch_us(start_time)) / 1e6) AS drain_per_second,
    last_battery / drain_per_second AS seconds_to_empty,
    greatest(last_battery - 20, 0) / drain_per_second AS seconds_to_low
FROM labelled
GROUP BY rover_id, start_time
HAVING count(*) >= 5 AND min(battery_percent) < max(battery_percent)
