-- uses: steps
SELECT rover_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
    arg_min(latitude, event_time) AS start_latitude, arg_min(longitude, event_time) AS start_longitude,
    arg_max(latitude, event_time) AS end_latitude, arg_max(longitude, event_time) AS end_longitude,
    sum(if(dt <= 30 AND meters <= 7 * dt + 25, meters, 0)) AS distance_m,
    sum(if(dt <= 30 AND drain > 0, drain, 0)) AS battery_used
FROM (
    SELECT *,
        count(*) FILTER (dt > 30) OVER track AS trip,
        lag(battery_percent) OVER track - battery_percent AS drain
    FROM steps
    WINDOW track AS (PARTITION BY rover_id ORDER BY event_time)
)
GROUP BY rover_id, trip
