-- uses: raw_messages
WITH winners AS (
    SELECT DISTINCT ON (rover_id) rover_id, event_id, msg_time,
        coalesce(latitude, 0) AS lat,
        coalesce(longitude, 0) AS lon,
        coalesce(battery_percent, 0) AS battery,
        coalesce(air_quality_index, 0) AS aqi,
        date_trunc('millisecond', event_time) AS seen,
        (is_alive IS NOT TRUE OR battery <= 0 OR lower(event_type) = 'rover_died') IS TRUE AS dead,
        NOT dead AND seen < TIMESTAMPTZ '2025-03-10 01:59:30Z' AS stale
    FROM raw_messages
    WHERE msg_time <= TIMESTAMPTZ '2025-03-10 02:00:00Z' AND event_id IS NOT NULL AND rover_id IS NOT NULL
        AND epoch_us(event_time) >= 1000
    ORDER BY seen DESC, msg_time, partition_id, msg_offset
)
SELECT rover_id, lat, lon, battery AS battery_percent, aqi AS air_quality_index, seen AS last_seen_utc,
    CASE WHEN dead THEN 'Dead' WHEN stale THEN 'Stale' WHEN battery <= 20 OR aqi >= 100 THEN 'Warning' ELSE 'Healthy' END AS status,
    if(dead, ['DEAD_ROVER'], []) || if(battery <= 20, ['LOW_BATTERY'], [])
        || if(aqi >= 100, ['HIGH_AIR_POLLUTION'], []) || if(stale, ['STALE_ROVER'], []) AS active_alerts,
    event_id AS last_event_id
FROM winners
WHERE regexp_matches(rover_id, '[^\s\pZ]') AND regexp_matches(event_id, '[^\s\pZ]')
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND msg_time > TIMESTAMPTZ '2025-03-10 01:55:00Z'
