WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY poll_time) AS poll FROM dashboard_polls
), compared AS (
    SELECT coalesce(now.poll, before.poll + 1) AS poll, coalesce(now.rover_id, before.rover_id) AS rover_id,
        CASE WHEN before.poll IS NULL THEN 'added' WHEN now.poll IS NULL THEN 'removed' ELSE 'updated' END AS change,
        now.lat, now.lon, now.heading_degrees, now.battery_percent, now.air_quality_index, now.last_seen_utc, now.status
    FROM numbered AS now FULL JOIN numbered AS before ON now.rover_id = before.rover_id AND now.poll = before.poll + 1
    WHERE (now.lat, now.lon, now.heading_degrees, now.battery_percent, now.air_quality_index, now.last_seen_utc,
            now.status)
        IS DISTINCT FROM (before.lat, before.lon, before.heading_degrees, before.battery_percent,
            before.air_quality_index, before.last_seen_utc, before.status)
)
SELECT poll_time, compared.* EXCLUDE (poll)
FROM compared JOIN (SELECT DISTINCT poll, poll_time FROM numbered) USING (poll)
