-- uses: strict_payloads
SELECT source, partition_id,
    CASE
        WHEN regexp_full_match(text, '[\s\pZ]*') OR msg_value IS NULL THEN 'blank'
        WHEN j IS NULL THEN 'not_object'
        WHEN NOT is_readable THEN 'mistyped'
        WHEN list_has_all(
            json_keys(j),
            ['eventId', 'roverId', 'eventTime', 'latitude', 'longitude', 'airQualityIndex', 'airQualityRaw', 'batteryPercent']
                || if(source = 'alert_topic', ['alertId', 'alertType'],
                      ['headingDegrees', 'speedMetersPerSecond', 'isAlive', 'eventType', 'sequence'])
        ) THEN 'complete'
        ELSE 'defaulted'
    END AS outcome,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM strict_payloads
WHERE source IN ('clean_topic', 'alert_topic')
GROUP BY ALL
