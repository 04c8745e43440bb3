SELECT rover_id, floor((heading_degrees % 360 + 360) % 360 / 45)::INT AS sector, count(*) AS readings,
    count(*) FILTER (heading_degrees < 0 OR heading_degrees >= 360) AS wrapped,
    avg(speed_meters_per_second) AS mean_speed
FROM telemetry_lake
WHERE rover_id IS NOT NULL AND heading_degrees IS NOT NULL
GROUP BY ALL
