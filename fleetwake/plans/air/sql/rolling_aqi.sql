-- uses: timed_rows
SELECT rover_id, event_time, air_quality_index,
    count(*) OVER recent AS window_readings,
    avg(air_quality_index) OVER recent AS rolling_mean,
    max(air_quality_index) OVER recent AS rolling_max
FROM (
    SELECT DISTINCT ON (rover_id, event_time) * FROM timed_rows WHERE air_quality_index IS NOT NULL ORDER BY kafka_timestamp, event_id
)
WINDOW recent AS (PARTITION BY rover_id ORDER BY epoch_us(event_time) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
