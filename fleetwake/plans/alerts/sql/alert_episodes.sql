WITH alerts AS (
    SELECT *, if(air_quality_index >= 100, 'HIGH_AIR_POLLUTION', 'LOW_BATTERY') AS alert_type,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY rover_id, alert_type ORDER BY event_time) AS gap_us
    FROM telemetry_lake
    WHERE rover_id IS NOT NULL AND event_time IS NOT NULL AND (air_quality_index >= 100 OR battery_percent <= 20)
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 30000000) OVER (PARTITION BY rover_id, alert_type ORDER BY event_time) AS episode
    FROM alerts
)
SELECT rover_id, alert_type, min(event_time) AS start_time, max(event_time) AS end_time,
    count(DISTINCT event_id) AS alerts, max(air_quality_index) AS peak_aqi, min(battery_percent) AS min_battery
FROM numbered
GROUP BY rover_id, alert_type, episode
