SELECT * FROM (
    SELECT event_id, rover_id, kafka_timestamp, unnest([
        if(regexp_matches(event_id, '[^\s\pZ]') AND regexp_matches(rover_id, '[^\s\pZ]'), NULL, 'blank_id'),
        if(epoch_us(event_time) > 0, NULL, 'bad_time'),
        if(abs(latitude) <= 90 AND abs(longitude) <= 180, NULL, 'bad_position'),
        if(heading_degrees < 0 OR heading_degrees >= 360, 'bad_heading', NULL),
        if(speed_meters_per_second NOT BETWEEN 0.5 AND 7, 'bad_speed', NULL),
        if(battery_percent NOT BETWEEN 0 AND 100, 'bad_battery', NULL),
        if(air_quality_raw NOT BETWEEN 0 AND 1, 'bad_air', NULL),
        if(is_alive != (battery_percent > 0), 'alive_mismatch', NULL),
        if(kafka_key != rover_id, 'key_mismatch', NULL)
    ]) AS rule
    FROM telemetry_lake
)
WHERE rule IS NOT NULL
