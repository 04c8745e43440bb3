-- The payloads that are read strictly, with the fields of all their formats. Null is no number, flag or time.
-- uses: payloads
SELECT source, msg_value, partition_id, msg_offset, msg_time, store_key, expires_at, text, j,
    j ->> 'alertId' AS alert_id,
    j ->> 'alertType' AS alert_type,
    coalesce(j ->> 'eventId', j ->> 'lastEventId') AS event_id,
    j ->> 'roverId' AS rover_id,
    try_cast(coalesce(j ->> 'eventTime', j ->> 'lastSeenUtc') AS TIMESTAMPTZ) AS event_time,
    try_cast(coalesce(j ->> 'latitude', j ->> 'lat') AS DOUBLE) AS latitude,
    try_cast(coalesce(j ->> 'longitude', j ->> 'lon') AS DOUBLE) AS longitude,
    try_cast(j ->> 'headingDegrees' AS DOUBLE) AS heading_degrees,
    try_cast(j ->> 'speedMetersPerSecond' AS DOUBLE) AS speed_meters_per_second,
    try_cast(j ->> 'airQualityIndex' AS INT) AS air_quality_index,
    try_cast(j ->> 'airQualityRaw' AS DOUBLE) AS air_quality_raw,
    try_cast(j ->> 'batteryPercent' AS DOUBLE) AS battery_percent,
    try_cast(j ->> 'isAlive' AS BOOLEAN) AS is_alive,
    j ->> 'eventType' AS event_type,
    try_cast(coalesce(j ->> 'sequence', j ->> 'processedSequence') AS INT) AS sequence_no,
    j IS NOT NULL AND len(list_filter(json_keys(j), lambda name: CASE
        WHEN name IN ('latitude', 'longitude', 'lat', 'lon', 'headingDegrees', 'speedMetersPerSecond',
                      'airQualityRaw', 'batteryPercent')
            THEN json_type(j, name) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        WHEN name IN ('airQualityIndex', 'sequence', 'processedSequence')
            THEN json_type(j, name) NOT LIKE '%INT' OR try_cast(j ->> name AS INT) IS NULL
        WHEN name IN ('eventTime', 'lastSeenUtc') THEN try_cast(j ->> name AS TIMESTAMPTZ) IS NULL
        WHEN name = 'isAlive' THEN json_type(j, name) != 'BOOLEAN'
        WHEN name = 'activeAlerts' THEN json_type(j, name) NOT IN ('ARRAY', 'NULL')
            OR len(list_filter(json_type(j, '$.activeAlerts[*]'), lambda kind: kind NOT IN ('VARCHAR', 'NULL'))) > 0
        WHEN name IN ('alertId', 'alertType', 'eventId', 'lastEventId', 'roverId', 'eventType', 'status')
            THEN json_type(j, name) IN ('ARRAY', 'OBJECT')
    END)) = 0 AS is_readable
FROM payloads
WHERE source != 'raw_topic'
