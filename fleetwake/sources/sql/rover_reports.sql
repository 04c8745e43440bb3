-- The clean events that name a rover and have a real time, with their status and the newest time before them.
-- uses: clean_events
SELECT *,
    CASE
        WHEN is_alive IS NOT TRUE OR coalesce(battery_percent, 0) <= 0 OR lower(event_type) = 'rover_died' THEN 'Dead'
        WHEN battery_percent <= 20 OR air_quality_index >= 100 THEN 'Warning'
        ELSE 'Healthy'
    END AS status,
    max(event_time) OVER (
        PARTITION BY rover_id ORDER BY msg_time, partition_id, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
FROM clean_events
WHERE rover_id IS NOT NULL AND epoch_us(event_time) > 0
