-- uses: mapped_rows
WITH compared AS (
    SELECT rover_id, air_quality_raw AS observed,
        (latitude - 52.2297) * 28 AS x, (longitude - 21.0122) * 28 AS y, floor(epoch_us(event_time) / 1e6) * 0.0008 AS t,
        greatest(0, least(1, 0.52 + 0.24 * sin(0.8 * x + 0.35 * y + t) + 0.16 * sin(-0.25 * x + 0.9 * y - 0.7 * t)
            + 0.08 * cos(1.2 * x - 0.55 * y + 0.4 * t))) AS expected
    FROM mapped_rows
    WHERE rover_id IS NOT NULL AND air_quality_raw IS NOT NULL
)
SELECT rover_id, count(*) AS readings, avg(observed) AS mean_observed, avg(expected) AS mean_expected,
    sqrt(avg((observed - expected) ^ 2)) AS rms_residual
FROM compared
GROUP BY rover_id
