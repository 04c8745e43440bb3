-- uses: raw_messages
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(type) END AS json_kind,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    key IN ('eventId', 'roverId', 'timestampUtc', 'lat', 'lon', 'headingDegrees', 'speedMetersPerSecond',
            'airQualityIndex', 'airQualityRaw', 'batteryPercent', 'isAlive', 'eventType', 'sequence') AS is_read
FROM raw_messages, json_each(j)
GROUP BY ALL
