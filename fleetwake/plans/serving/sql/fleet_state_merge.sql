-- uses: accepted_reports, stored_states
WITH offered AS (
    SELECT * REPLACE ('fleet:rover:' || rover_id || ':latest' AS store_key) FROM accepted_reports
    QUALIFY event_time = max(event_time) OVER (PARTITION BY rover_id)
), merged AS (
    SELECT store_key,
        (s.is_readable AND epoch_us(s.event_time) > 0) IS TRUE AS usable,
        CASE
            WHEN s.source IS NULL THEN 'inserted'
            WHEN o.source IS NULL THEN 'untouched'
            WHEN NOT usable OR o.event_time > s.event_time THEN 'updated'
            ELSE 'kept'
        END AS action,
        CASE
            WHEN action IN ('inserted', 'updated') THEN {seen: o.event_time, id: o.event_id, battery: coalesce(o.battery_percent, 0)}
            WHEN usable THEN {seen: s.event_time, id: s.event_id, battery: coalesce(s.battery_percent, 0)}
        END AS state
    FROM stored_states s FULL JOIN offered o USING (store_key)
)
SELECT store_key, action, state.seen AS last_seen_utc, state.id AS last_event_id, state.battery AS battery_percent
FROM merged
