-- uses: timed_rows
WITH series AS (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows WHERE air_quality_raw IS NOT NULL ORDER BY kafka_timestamp, event_id
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY rover_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY rover_id, air_quality_raw ORDER BY event_time) AS island
    FROM series
)
SELECT rover_id, min(event_time) AS start_time, max(event_time) AS end_time, air_quality_raw, count(*) AS readings
FROM islands
GROUP BY rover_id, air_quality_raw, island
HAVING count(*) >= 10
