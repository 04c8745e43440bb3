-- uses: mapped_rows
WITH visits AS (
    SELECT rover_id, cell_y, cell_x, time_bucket(INTERVAL 10 MINUTE, event_time) AS slot, avg(air_quality_raw) AS own
    FROM mapped_rows
    WHERE rover_id IS NOT NULL AND air_quality_raw IS NOT NULL
    GROUP BY ALL
), met AS (
    SELECT *, avg(own) OVER (
        PARTITION BY cell_y, cell_x, slot ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS peer
    FROM visits
)
SELECT rover_id, count(*) AS meetings, avg(own) AS own_mean, avg(peer) AS peer_mean,
    if(peer_mean >= 0.001, own_mean / peer_mean, NULL) AS gain
FROM met
WHERE peer IS NOT NULL
GROUP BY rover_id
