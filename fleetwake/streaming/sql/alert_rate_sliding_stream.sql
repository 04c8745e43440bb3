-- uses: published_alerts
SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start, alert_type,
    count(DISTINCT alert_id) AS alerts,
    count(DISTINCT rover_id) AS rovers
FROM (SELECT *, unnest(range(5)) AS back FROM published_alerts)
WHERE alert_id IS NOT NULL AND alert_type IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(msg_time)) <= 600000000
GROUP BY ALL
