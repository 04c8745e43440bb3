-- uses: accepted_reports
SELECT rover_id, event_time AS last_seen_utc,
    greatest(event_time + INTERVAL 30 SECOND, msg_time) AS stale_at,
    lead(msg_time) OVER (PARTITION BY rover_id ORDER BY event_time) AS recovered_at
FROM accepted_reports
WHERE msg_time <= TIMESTAMPTZ '2025-03-09 22:00:00Z'
QUALIFY status != 'Dead' AND event_time + INTERVAL 30 SECOND < coalesce(recovered_at, TIMESTAMPTZ '2025-03-09 22:00:00Z')
