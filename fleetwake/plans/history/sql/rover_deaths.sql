-- uses: readings
WITH judged AS (
    SELECT *, (NOT is_alive OR battery_percent <= 0 OR lower(event_type) = 'rover_died') IS TRUE AS dead,
        (NOT dead AND battery_percent <= 20) IS TRUE AS low
    FROM readings
), compared AS (
    SELECT *, lag(dead) OVER life AS was_dead, lag(low, 1, false) OVER life AS was_low FROM judged
    WINDOW life AS (PARTITION BY rover_id ORDER BY event_time)
)
SELECT rover_id, event_time AS died_at, event_id, latitude, longitude,
    if(was_low, max(event_time) FILTER (low AND NOT was_low) OVER (PARTITION BY rover_id ORDER BY event_time), NULL) AS warned_at,
    (epoch_us(died_at) - epoch_us(warned_at)) / 1e6 AS warning_seconds
FROM compared
QUALIFY dead AND NOT was_dead
