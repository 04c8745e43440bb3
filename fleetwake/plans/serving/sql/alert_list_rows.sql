-- uses: listed_alerts
SELECT (row_number() OVER (ORDER BY event_time DESC NULLS LAST, list_index))::INT AS list_position,
    alert_type,
    coalesce(lower(alert_type), '') AS alert_class,
    rover_id,
    air_quality_index,
    round(battery_percent::VARCHAR::DECIMAL(38, 20), 1) || '%' AS battery_text,
    coalesce(strftime(event_time, '%H:%M:%S'), '--') AS time_label,
    CASE WHEN event_time IS NULL THEN '--' WHEN age < 60 THEN age || 's ago' ELSE (age + 30) // 60 || 'm ago' END AS age_label
FROM (
    SELECT *, greatest((epoch_us(TIMESTAMPTZ '2025-03-09 22:00:00Z') - epoch_us(event_time) + 500000) // 1000000, 0) AS age
    FROM listed_alerts
    WHERE list_index < 20
)
