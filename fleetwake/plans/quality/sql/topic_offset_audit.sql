WITH messages AS (
    SELECT *, msg_offset - lag(msg_offset) OVER log AS step, msg_time < lag(msg_time) OVER log AS goes_back,
        count(msg_key) OVER (PARTITION BY source, partition_id, msg_key) AS key_messages
    FROM (
        SELECT 'raw_topic' AS source, * FROM raw_topic
        UNION ALL SELECT 'clean_topic', * FROM clean_topic
        UNION ALL SELECT 'alert_topic', * FROM alert_topic
    )
    WINDOW log AS (PARTITION BY source, partition_id ORDER BY msg_offset)
)
SELECT source, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (goes_back) AS time_reversals,
    max(key_messages) AS top_key_messages,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS load_share
FROM messages
GROUP BY source, partition_id
