-- uses: raw_messages
WITH inserted AS (
    SELECT DISTINCT ON (event_id) event_time::DATE AS event_date, true AS is_new
    FROM raw_messages ANTI JOIN telemetry_lake USING (event_id)
    WHERE event_id IS NOT NULL
    ORDER BY msg_time, partition_id, msg_offset
)
SELECT event_date, count(*) FILTER (NOT is_new) AS existing_rows, count(*) FILTER (is_new) AS inserted_rows,
    count(*) AS total_rows
FROM (FROM inserted UNION ALL SELECT event_date, false FROM telemetry_lake)
GROUP BY event_date
