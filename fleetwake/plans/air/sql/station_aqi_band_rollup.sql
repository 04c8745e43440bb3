SELECT ['day', 'station', NULL, 'all'][grouping(station_id, utc_date) + 1] AS level, station_id, utc_date,
    count(*) AS readings,
    count(*) FILTER (aqi <= 50) AS good,
    count(*) FILTER (aqi BETWEEN 51 AND 100) AS moderate,
    count(*) FILTER (aqi BETWEEN 101 AND 150) AS unhealthy,
    count(*) FILTER (aqi > 150) AS hazard,
    avg(aqi) AS mean_aqi
FROM (
    SELECT try(json_text ->> 'stationId') AS station_id, event_time::DATE AS utc_date, air_quality_index AS aqi
    FROM telemetry_lake
    WHERE event_time IS NOT NULL AND air_quality_index IS NOT NULL
)
GROUP BY ROLLUP (station_id, utc_date)
HAVING count(*) > 0
