-- uses: stored_states
SELECT store_key,
    CASE WHEN source IS NULL THEN 'no_entry' WHEN is_member IS NULL THEN 'not_member' ELSE coalesce(fault, 'served') END AS verdict
FROM stored_states
FULL JOIN (SELECT 'fleet:rover:' || rover_id || ':latest' AS store_key, true AS is_member FROM active_rovers) USING (store_key)
