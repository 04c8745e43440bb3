SELECT poll_time, rover_id,
    coalesce(nullif(lower(status), ''), 'stale') AS status_class,
    air_quality_index,
    round(battery_percent::VARCHAR::DECIMAL(38, 20), 1) || '%' AS battery_text,
    floor(heading_degrees + 0.5)::BIGINT AS heading,
    if(age < 60, age || 's ago', (age + 30) // 60 || 'm ago') AS seen_label
FROM (SELECT *, greatest((epoch_us(poll_time) - epoch_us(last_seen_utc) + 500000) // 1000000, 0) AS age FROM dashboard_polls)
