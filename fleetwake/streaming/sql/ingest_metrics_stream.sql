-- uses: raw_messages
SELECT partition_id, date_trunc('minute', msg_time) AS minute_start,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(event_id) AS accepted,
    count(*) - count(event_id) AS rejected,
    count(event_id) FILTER (event_time IS NULL) AS no_event_time,
    count(event_id) FILTER (air_quality_index >= 100) AS pollution_alerts,
    count(event_id) FILTER (coalesce(air_quality_index, 0) < 100 AND battery_percent <= 20) AS battery_alerts
FROM raw_messages
GROUP BY ALL
