-- uses: raw_messages
WITH lateness AS (
    SELECT max(epoch_us(event_time)) OVER (
        ORDER BY msg_time, partition_id, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_time) AS late_us
    FROM raw_messages
    WHERE event_id IS NOT NULL AND epoch_us(event_time) > 0 AND event_time <= msg_time
)
SELECT *, late_messages / nullif(messages, 0) AS late_share
FROM (
    SELECT delay_seconds,
        (SELECT count(*) FROM lateness) AS messages,
        (SELECT count(*) FROM lateness WHERE late_us > delay_seconds * 1000000::BIGINT) AS late_messages
    FROM (SELECT unnest([1, 5, 30, 120, 300, 3600]) AS delay_seconds)
)
