SELECT event_date, event_id, rover_id, event_time, latitude, longitude, air_quality_index, battery_percent
FROM telemetry_lake
WHERE event_date BETWEEN DATE '2025-03-07' AND DATE '2025-03-08'
    AND latitude BETWEEN 52.1697 AND 52.2897 AND longitude BETWEEN 20.9522 AND 21.0722
