-- uses: timed_rows
WITH series AS (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows WHERE sequence_no IS NOT NULL ORDER BY kafka_timestamp, event_id
)
SELECT rover_id, count(*) AS readings,
    count(*) FILTER (step > 1) AS gaps,
    sum(greatest(step - 1, 0))::BIGINT AS missing_reports,
    count(*) FILTER (step < 0) AS restarts,
    count(*) FILTER (step = 0) AS stalls,
    missing_reports / (missing_reports + readings) AS loss_rate
FROM (SELECT rover_id, sequence_no::BIGINT - lag(sequence_no) OVER (PARTITION BY rover_id ORDER BY event_time) AS step FROM series)
GROUP BY rover_id
