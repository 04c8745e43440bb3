WITH calendar AS (
    SELECT poll_time, lead(poll_time) OVER (ORDER BY poll_time) AS next_poll FROM dashboard_polls GROUP BY poll_time
), present AS (
    SELECT poll_time, rover_id FROM dashboard_polls
), inherited AS (
    SELECT next_poll, rover_id FROM dashboard_polls JOIN calendar USING (poll_time) WHERE next_poll IS NOT NULL
)
SELECT *, 'added' AS change FROM (FROM present EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM present)
