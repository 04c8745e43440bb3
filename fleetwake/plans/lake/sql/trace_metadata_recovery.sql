WITH last_values AS (
    SELECT json_text,
        arg_max_null(value ->> '$', id) FILTER (key = 'stationId') AS station_id,
        arg_max_null(value ->> '$', id) FILTER (key = 'traceId') AS trace_id
    FROM (SELECT DISTINCT json_text FROM telemetry_lake), json_each(if(json_valid(json_text), json_text, '{}'))
    GROUP BY json_text
)
SELECT event_id, rover_id, station_id, trace_id, trace_id = 'trace-' || rover_id || '-' || sequence_no AS trace_matches
FROM telemetry_lake LEFT JOIN last_values USING (json_text)
