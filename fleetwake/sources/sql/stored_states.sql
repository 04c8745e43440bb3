-- The entries of the state store, with the first reason, if any, why one cannot be served at the dump time.
-- uses: strict_payloads
SELECT *,
    CASE
        WHEN expires_at <= TIMESTAMPTZ '2025-03-09 22:00:00Z' THEN 'expired'
        WHEN NOT is_readable THEN 'unreadable'
        WHEN regexp_full_match(coalesce(rover_id, ''), '[\s\pZ]*')
            OR regexp_full_match(coalesce(event_id, ''), '[\s\pZ]*') THEN 'blank_id'
        WHEN coalesce(epoch_us(event_time), 0) <= 0 THEN 'bad_time'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position'
    END AS fault
FROM strict_payloads
WHERE source = 'state_store'
