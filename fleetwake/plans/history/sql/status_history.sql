-- uses: readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY rover_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY rover_id, status ORDER BY event_time) AS island
    FROM readings
)
SELECT rover_id, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY rover_id ORDER BY min(event_time)) AS valid_to,
    status, count(*) AS readings
FROM islands
GROUP BY rover_id, status, island
