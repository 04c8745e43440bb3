-- uses: clean_events, published_alerts
WITH due AS (
    SELECT event_id || if(air_quality_index >= 100, ':HIGH_AIR_POLLUTION', ':LOW_BATTERY') AS alert_id, count(*) AS n
    FROM clean_events
    WHERE event_id IS NOT NULL AND (air_quality_index >= 100 OR battery_percent <= 20)
    GROUP BY 1
), sent AS (
    SELECT alert_id, count(*) AS n FROM published_alerts WHERE alert_id IS NOT NULL GROUP BY alert_id
)
SELECT alert_id, coalesce(due.n, 0) AS expected, coalesce(sent.n, 0) AS published,
    CASE WHEN published = 0 THEN 'missing' WHEN expected = 0 THEN 'unexpected' WHEN published > 1 THEN 'repeated' END AS verdict
FROM due FULL JOIN sent USING (alert_id)
WHERE verdict IS NOT NULL
