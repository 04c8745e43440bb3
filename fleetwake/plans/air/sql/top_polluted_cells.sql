-- uses: mapped_rows
WITH cells AS (
    SELECT utc_date, cell_y, cell_x, count(*) AS readings, sum(air_quality_index)::DOUBLE / count(*) AS mean_aqi,
        count(*) FILTER (air_quality_index >= 100) / count(*) AS polluted_share
    FROM mapped_rows
    WHERE air_quality_index IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT utc_date,
    (row_number() OVER (PARTITION BY utc_date ORDER BY mean_aqi DESC, readings DESC, cell_y, cell_x))::INT AS cell_rank,
    * EXCLUDE (utc_date)
FROM cells
QUALIFY cell_rank <= 10
