-- uses: clean_events
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    floor(latitude * 200)::INT AS cell_y,
    floor(longitude * 200)::INT AS cell_x,
    count(*) AS readings,
    avg(air_quality_index) AS mean_aqi,
    max(air_quality_index) AS max_aqi,
    count(*) FILTER (air_quality_index >= 100) AS polluted_readings
FROM clean_events
WHERE air_quality_index IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND abs(epoch_us(event_time) - epoch_us(msg_time)) <= 600000000
GROUP BY ALL
