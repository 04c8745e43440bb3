-- uses: timed_rows
SELECT rover_id, count(*) AS records, min(lag_us) AS min_lag_us,
    list_sort(list(lag_us))[(count(*) + 1) // 2] AS median_lag_us,
    max(lag_us) AS max_lag_us,
    count(*) FILTER (lag_us < 0) AS future_records,
    abs(median_lag_us) > 30000000 AS is_skewed
FROM (SELECT rover_id, epoch_us(kafka_timestamp) - epoch_us(event_time) AS lag_us FROM timed_rows)
GROUP BY rover_id
