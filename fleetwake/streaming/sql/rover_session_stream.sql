-- uses: clean_events
WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY rover_id ORDER BY event_time) AS gap_us
    FROM clean_events
    WHERE rover_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(msg_time)) <= 600000000
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 30000000) OVER (PARTITION BY rover_id ORDER BY event_time) AS spell FROM gaps
)
SELECT rover_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
    min(battery_percent) AS min_battery, max(air_quality_index) AS max_aqi
FROM numbered
GROUP BY rover_id, spell
