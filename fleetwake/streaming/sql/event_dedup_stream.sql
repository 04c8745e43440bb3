-- uses: raw_messages
SELECT DISTINCT ON (event_id, event_time) event_id, event_time, rover_id, air_quality_index, battery_percent
FROM raw_messages
WHERE event_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(msg_time)) <= 600000000
ORDER BY msg_time, partition_id, msg_offset
