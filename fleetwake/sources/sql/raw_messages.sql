-- All raw messages, read leniently.
-- uses: payloads
SELECT msg_key, msg_value, partition_id, msg_offset, msg_time, text, j,
    j ->> 'eventId' AS event_id,
    j ->> 'roverId' AS rover_id,
    try_cast(j ->> 'timestampUtc' AS TIMESTAMPTZ) AS event_time,
    try_cast((j -> 'lat')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((j -> 'lon')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((j -> 'headingDegrees')::VARCHAR AS DOUBLE) AS heading_degrees,
    try_cast((j -> 'speedMetersPerSecond')::VARCHAR AS DOUBLE) AS speed_meters_per_second,
    if(json_type(j, 'airQualityIndex') LIKE '%INT', try_cast(j ->> 'airQualityIndex' AS INT), NULL) AS air_quality_index,
    try_cast((j -> 'airQualityRaw')::VARCHAR AS DOUBLE) AS air_quality_raw,
    try_cast((j -> 'batteryPercent')::VARCHAR AS DOUBLE) AS battery_percent,
    if(json_type(j, 'isAlive') = 'BOOLEAN', (j ->> 'isAlive') = 'true', NULL) AS is_alive,
    j ->> 'eventType' AS event_type,
    if(json_type(j, 'sequence') LIKE '%INT', try_cast(j ->> 'sequence' AS INT), NULL) AS sequence_no
FROM payloads
WHERE source = 'raw_topic'
