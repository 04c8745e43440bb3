-- The lake rows that name a rover and have a real time, with the status that the live state would give them.
SELECT *,
    CASE
        WHEN is_alive IS NOT TRUE OR coalesce(battery_percent, 0) <= 0 OR lower(event_type) = 'rover_died' THEN 'Dead'
        WHEN battery_percent <= 20 OR air_quality_index >= 100 THEN 'Warning'
        ELSE 'Healthy'
    END AS status
FROM telemetry_lake
WHERE rover_id IS NOT NULL AND epoch_us(event_time) > 0
