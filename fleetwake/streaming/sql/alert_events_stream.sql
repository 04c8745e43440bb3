-- uses: raw_messages
SELECT rover_id AS record_key, event_id || ':' || alert_type AS alert_id, alert_type, event_id, rover_id,
    date_trunc('millisecond', event_time) AS event_time, latitude, longitude, air_quality_index, air_quality_raw,
    battery_percent
FROM (SELECT *, if(air_quality_index >= 100, 'HIGH_AIR_POLLUTION', 'LOW_BATTERY') AS alert_type FROM raw_messages)
WHERE event_id IS NOT NULL AND (air_quality_index >= 100 OR battery_percent <= 20)
