SELECT poll_time, rover_id,
    greatest(3, least(97, 50 + (lon - 21.0122) / 0.06 * 50)) AS x_percent,
    greatest(3, least(97, 50 - (lat - 52.2297) / 0.06 * 50)) AS y_percent,
    coalesce(nullif(lower(status), ''), 'stale') AS status_class,
    CASE
        WHEN air_quality_index <= 50 THEN 'good'
        WHEN air_quality_index <= 100 THEN 'moderate'
        WHEN air_quality_index <= 150 THEN 'unhealthy'
        ELSE 'hazard'
    END AS aqi_band,
    heading_degrees
FROM dashboard_polls
