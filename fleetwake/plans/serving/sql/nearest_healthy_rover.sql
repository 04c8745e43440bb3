WITH fleet AS (
    SELECT *, coalesce(nullif(lower(status), ''), 'stale') AS status_class FROM dashboard_polls
    QUALIFY poll_time = max(poll_time) OVER ()
)
SELECT s.rover_id, s.status_class, helper_id, distance_m
FROM fleet s
LEFT JOIN LATERAL (
    SELECT h.rover_id AS helper_id,
        sqrt(((h.lat - s.lat) * 111320) ^ 2 + ((h.lon - s.lon) * 111320 * cos(radians(s.lat))) ^ 2) AS distance_m
    FROM fleet h
    WHERE h.status_class = 'healthy' AND distance_m <= 2000
    ORDER BY distance_m, helper_id
    LIMIT 1
) ON true
WHERE s.status_class IN ('dead', 'stale')
