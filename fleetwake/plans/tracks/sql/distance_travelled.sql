-- uses: steps
SELECT rover_id, event_time::DATE AS utc_date,
    count(*) FILTER (counts) AS steps,
    count(*) FILTER (NOT counts) AS skipped_steps,
    coalesce(sum(meters) FILTER (counts), 0) AS distance_m,
    coalesce(sum(dt) FILTER (counts), 0) AS tracked_seconds
FROM (SELECT *, dt <= 30 AND meters <= 7 * dt + 25 AS counts FROM steps)
GROUP BY ALL
