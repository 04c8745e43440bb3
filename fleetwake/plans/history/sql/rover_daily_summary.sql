-- uses: readings
SELECT rover_id, event_time::DATE AS utc_date, count(*) AS readings,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    arg_min(battery_percent, event_time) AS first_battery,
    arg_max(battery_percent, event_time) AS last_battery,
    avg(speed_meters_per_second) AS mean_speed,
    avg(air_quality_index) AS mean_aqi,
    max(air_quality_index) AS max_aqi,
    count(*) FILTER (air_quality_index >= 100) AS pollution_alerts,
    count(*) FILTER (coalesce(air_quality_index, 0) < 100 AND battery_percent <= 20) AS battery_alerts
FROM readings
GROUP BY ALL
