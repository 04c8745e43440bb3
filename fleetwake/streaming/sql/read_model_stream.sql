-- uses: accepted_reports, listed_alerts
SELECT 'fleet:rover:' || rover_id || ':latest' AS store_key, 1::BIGINT AS entries,
    arg_max_null(event_id, event_time) AS event_id
FROM accepted_reports GROUP BY 1
UNION ALL
SELECT 'fleet:alert:' || coalesce(alert_id, ''), 1, arg_min_null(event_id, list_index) FROM listed_alerts GROUP BY 1
UNION ALL
SELECT 'fleet:rovers:active', count(DISTINCT rover_id), NULL FROM accepted_reports HAVING count(*) > 0
UNION ALL
SELECT 'fleet:alerts:latest', least(count(*), 100), arg_min_null(event_id, list_index)
FROM listed_alerts HAVING count(*) > 0
