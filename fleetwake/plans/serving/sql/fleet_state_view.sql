-- uses: stored_states
WITH shown AS (
    SELECT s.* REPLACE (a.rover_id AS rover_id),
        coalesce((j -> 'activeAlerts')::VARCHAR[], []) AS tags,
        event_time < TIMESTAMPTZ '2025-03-09 21:59:30Z' AND (j ->> 'status') IS DISTINCT FROM 'Dead' AS stale
    FROM active_rovers a JOIN stored_states s ON s.store_key = 'fleet:rover:' || a.rover_id || ':latest'
    WHERE fault IS NULL
)
SELECT rover_id,
    coalesce(latitude, 0) AS lat,
    coalesce(longitude, 0) AS lon,
    coalesce(heading_degrees, 0) AS heading_degrees,
    coalesce(speed_meters_per_second, 0) AS speed_meters_per_second,
    coalesce(battery_percent, 0) AS battery_percent,
    coalesce(air_quality_index, 0) AS air_quality_index,
    event_time AS last_seen_utc,
    if(stale, 'Stale', j ->> 'status') AS status,
    if(stale AND NOT list_contains(tags, 'STALE_ROVER'), list_append(tags, 'STALE_ROVER'), tags) AS active_alerts,
    coalesce(sequence_no, 0) AS processed_sequence,
    event_id AS last_event_id,
    row_number() OVER (ORDER BY rover_id) AS list_position
FROM shown
