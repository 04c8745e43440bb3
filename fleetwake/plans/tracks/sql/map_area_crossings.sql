-- uses: steps
WITH stay_starts AS (
    SELECT *, latitude BETWEEN 52.1697 AND 52.2897 AND longitude BETWEEN 20.9522 AND 21.0722 AS inside
    FROM steps
    QUALIFY inside IS DISTINCT FROM lag(inside) OVER (PARTITION BY rover_id ORDER BY event_time)
)
SELECT rover_id, event_time, if(inside, 'enter', 'exit') AS direction, latitude, longitude,
    if(inside, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY rover_id ORDER BY event_time), NULL)
        / 1e6 AS seconds_outside
FROM stay_starts
QUALIFY previous_time IS NOT NULL
