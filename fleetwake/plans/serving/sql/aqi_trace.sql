SELECT (row_number() OVER (ORDER BY poll_time DESC, rover_id DESC))::INT AS dot_rank, poll_time, rover_id,
    air_quality_index,
    greatest(3, least(97, 50 + (lon - 21.0122) / 0.06 * 50)) AS x_percent,
    greatest(3, least(97, 50 - (lat - 52.2297) / 0.06 * 50)) AS y_percent,
    128 - 128 * greatest(0, least(1, (air_quality_index::DOUBLE - 50) / 90)) AS hue
FROM dashboard_polls
QUALIFY dot_rank <= 900
