-- uses: rover_reports
SELECT partition_id, msg_offset, rover_id, event_id,
    (epoch_us(newest_before) - epoch_us(event_time)) // 1000 AS behind_ms,
    if(event_time = newest_before, 'tie', 'older') AS kind
FROM rover_reports
WHERE event_time <= newest_before
