-- uses: raw_messages
SELECT partition_id, msg_offset, msg_time,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'blank'
        WHEN j IS NULL THEN 'not_object'
        ELSE 'no_event_id'
    END AS reason,
    octet_length(msg_value)::INT AS value_bytes
FROM raw_messages
WHERE event_id IS NULL
