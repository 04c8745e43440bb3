SELECT aqi_limit, battery_limit,
    count(*) FILTER (air_quality_index >= aqi_limit) AS pollution_alerts,
    count(*) FILTER ((air_quality_index >= aqi_limit) IS NOT TRUE AND battery_percent <= battery_limit) AS battery_alerts,
    count(*) FILTER (air_quality_index >= aqi_limit AND battery_percent <= battery_limit) AS masked_battery,
    count(DISTINCT rover_id) AS rovers_alerted
FROM (SELECT aqi_limit, unnest([10, 20, 30]) AS battery_limit FROM (SELECT unnest([90, 100, 110]) AS aqi_limit))
LEFT JOIN telemetry_lake ON air_quality_index >= aqi_limit OR battery_percent <= battery_limit
GROUP BY ALL
