-- Every message and store entry with its text and, if that is a JSON object, its fields.
WITH texts AS (
    SELECT 'raw_topic' AS source, *, try(decode(msg_value)) AS text FROM raw_topic
    UNION ALL BY NAME SELECT 'clean_topic' AS source, *, try(decode(msg_value)) AS text FROM clean_topic
    UNION ALL BY NAME SELECT 'alert_topic' AS source, *, try(decode(msg_value)) AS text FROM alert_topic
    UNION ALL BY NAME SELECT 'state_store' AS source, *, store_value AS text FROM state_store
    UNION ALL BY NAME SELECT 'alert_store' AS source, *, store_value AS text FROM alert_store
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS object FROM texts
), last_occurrences AS (
    SELECT text, json_group_object(key, value) AS object
    FROM (
        SELECT text, key, value
        FROM (SELECT DISTINCT text, object FROM objects WHERE list_unique(json_keys(object)) < len(json_keys(object))),
            json_each(object)
        QUALIFY row_number() OVER (PARTITION BY text, key ORDER BY id DESC) = 1
    )
    GROUP BY text
)
SELECT objects.* EXCLUDE (object), coalesce(last_occurrences.object, objects.object) AS j
FROM objects LEFT JOIN last_occurrences USING (text)
