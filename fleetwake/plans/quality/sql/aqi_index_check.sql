SELECT event_id, rover_id, air_quality_raw, air_quality_index,
    if(air_quality_raw BETWEEN 0 AND 1, round_even(70 + air_quality_raw * 50, 0), NULL)::INT AS expected_index,
    if(expected_index IS NULL, 'raw_out_of_range', 'mismatch') AS verdict,
    (air_quality_index >= 100) != (expected_index >= 100) AS changes_alert
FROM telemetry_lake
WHERE air_quality_raw IS NOT NULL AND air_quality_index IS NOT NULL AND air_quality_index IS DISTINCT FROM expected_index
