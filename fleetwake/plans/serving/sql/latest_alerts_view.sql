-- uses: listed_alerts
SELECT request,
    (row_number() OVER (PARTITION BY request ORDER BY event_time DESC NULLS LAST, list_index))::INT AS list_position,
    listed_alerts.* EXCLUDE (list_index, msg_time)
FROM listed_alerts
JOIN (VALUES ('default', 20), ('take_0', 1), ('take_10', 10), ('take_500', 100)) AS requests(request, n) ON list_index < n
