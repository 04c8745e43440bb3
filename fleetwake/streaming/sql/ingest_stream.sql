-- uses: raw_messages
SELECT sink, rover_id, count(*) AS records, count(DISTINCT event_id) AS distinct_events
FROM (SELECT *, unnest(['clean', 'lake', 'alerts']) AS sink FROM raw_messages WHERE event_id IS NOT NULL)
WHERE sink != 'alerts' OR air_quality_index >= 100 OR battery_percent <= 20
GROUP BY ALL
