-- uses: timed_rows
SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x,
    count(*) AS steps,
    count(*) FILTER (skipped > 0) AS dropouts,
    sum(greatest(skipped, 0))::BIGINT AS missing_reports,
    count(DISTINCT rover_id) FILTER (skipped > 0) AS rovers_affected,
    missing_reports / (missing_reports + steps) AS loss_rate
FROM (
    SELECT *, lead(sequence_no::BIGINT) OVER (PARTITION BY rover_id ORDER BY event_time) - sequence_no - 1 AS skipped
    FROM (
        SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows
        WHERE sequence_no IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        ORDER BY kafka_timestamp, event_id
    )
)
WHERE skipped IS NOT NULL
GROUP BY cell_y, cell_x
HAVING dropouts > 0
