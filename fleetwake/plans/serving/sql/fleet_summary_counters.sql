SELECT poll_time, count(*) AS total,
    count(*) FILTER (lower(status) = 'healthy') AS healthy,
    count(*) FILTER (lower(status) = 'warning') AS warning,
    count(*) FILTER (coalesce(lower(status), '') IN ('stale', '')) AS stale,
    count(*) FILTER (lower(status) = 'dead') AS dead
FROM dashboard_polls
GROUP BY poll_time
