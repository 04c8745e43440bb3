-- The lake rows with a time and a valid position, with their map cell, hour and date.
SELECT *,
    floor(latitude * 200)::INT AS cell_y,
    floor(longitude * 200)::INT AS cell_x,
    date_trunc('hour', event_time) AS hour_start,
    event_time::DATE AS utc_date
FROM telemetry_lake
WHERE event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
