-- uses: published_alerts
WITH written AS (
    SELECT * REPLACE ('fleet:alert:' || coalesce(alert_id, '') AS store_key, msg_time + INTERVAL 300 SECOND AS expires_at)
    FROM published_alerts
), versions AS (
    SELECT * FROM written UNION ALL SELECT * FROM strict_payloads WHERE source = 'alert_store'
)
SELECT store_key,
    CASE count(msg_time) OVER entry WHEN 0 THEN 'stored' WHEN count(*) OVER entry THEN 'inserted' ELSE 'replaced' END AS origin,
    count(msg_time) OVER entry AS writes,
    if(is_readable, rover_id, NULL) AS rover_id,
    if(is_readable, event_time, NULL) AS event_time,
    if(is_readable, coalesce(battery_percent, 0), NULL) AS battery_percent,
    expires_at,
    coalesce(expires_at > TIMESTAMPTZ '2025-03-09 22:00:00Z', true) AS is_live
FROM versions
WINDOW entry AS (PARTITION BY store_key)
QUALIFY row_number() OVER (entry ORDER BY msg_time DESC NULLS LAST, partition_id DESC, msg_offset DESC) = 1
