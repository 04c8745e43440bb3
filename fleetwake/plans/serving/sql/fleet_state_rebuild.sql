-- uses: timed_rows
SELECT DISTINCT ON (rover_id) rover_id,
    coalesce(latitude, 0) AS lat,
    coalesce(longitude, 0) AS lon,
    coalesce(heading_degrees, 0) AS heading_degrees,
    coalesce(speed_meters_per_second, 0) AS speed_meters_per_second,
    coalesce(battery_percent, 0) AS battery_percent,
    coalesce(air_quality_index, 0) AS air_quality_index,
    date_trunc('millisecond', event_time) AS last_seen_utc,
    status,
    if(status = 'Dead', ['DEAD_ROVER'], []) || if(battery_percent > 20, [], ['LOW_BATTERY'])
        || if(air_quality_index >= 100, ['HIGH_AIR_POLLUTION'], []) AS active_alerts,
    coalesce(sequence_no, 0) AS processed_sequence,
    event_id AS last_event_id
FROM timed_rows
WHERE kafka_timestamp <= TIMESTAMPTZ '2025-03-08 13:10:00Z' AND epoch_us(event_time) >= 1000
ORDER BY last_seen_utc DESC, kafka_timestamp, event_id
