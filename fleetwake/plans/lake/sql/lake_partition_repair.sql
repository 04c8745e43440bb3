SELECT old_date, new_date, count(*) AS records, old_date IS DISTINCT FROM new_date AS moved
FROM (SELECT event_date AS old_date, event_time::DATE AS new_date FROM telemetry_lake)
GROUP BY old_date, new_date
