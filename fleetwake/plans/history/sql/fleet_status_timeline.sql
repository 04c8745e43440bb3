-- uses: readings
WITH in_view AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS tick_time FROM readings
), shown AS (
    SELECT DISTINCT ON (rover_id, tick_time) tick_time,
        if(status != 'Dead' AND epoch_us(tick_time) - epoch_us(event_time) > 30000000, 'Stale', status) AS status
    FROM in_view
    WHERE epoch_us(tick_time) - epoch_us(event_time) BETWEEN 0 AND 299999999
    ORDER BY event_time DESC
)
SELECT tick_time, count(*) AS total,
    count(*) FILTER (status = 'Healthy') AS healthy,
    count(*) FILTER (status = 'Warning') AS warning,
    count(*) FILTER (status = 'Stale') AS stale,
    count(*) FILTER (status = 'Dead') AS dead
FROM shown
GROUP BY tick_time
