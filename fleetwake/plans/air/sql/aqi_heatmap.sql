-- uses: mapped_rows
SELECT hour_start, cell_y, cell_x, count(*) AS readings, count(DISTINCT rover_id) AS rovers,
    avg(air_quality_index) AS mean_aqi,
    max(air_quality_index) AS max_aqi,
    CASE WHEN mean_aqi <= 50 THEN 'good' WHEN mean_aqi <= 100 THEN 'moderate' WHEN mean_aqi <= 150 THEN 'unhealthy'
        ELSE 'hazard' END AS aqi_band,
    128 - 128 * greatest(0, least(1, (mean_aqi - 50) / 90)) AS hue
FROM mapped_rows
WHERE air_quality_index IS NOT NULL
GROUP BY hour_start, cell_y, cell_x
