-- uses: accepted_reports
SELECT rover_id, event_time, event_id,
    lag(status) OVER (PARTITION BY rover_id ORDER BY event_time) AS old_status,
    status AS new_status,
    msg_time AS changed_at
FROM accepted_reports
QUALIFY old_status IS DISTINCT FROM new_status
