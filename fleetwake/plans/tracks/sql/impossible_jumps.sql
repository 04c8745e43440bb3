-- uses: steps
SELECT rover_id, event_time, event_id, previous_event_id, dt AS elapsed_seconds, meters AS distance_m
FROM steps
WHERE meters > 7 * dt + 25
