"""Check that approximate jobs stay within their error bounds of the exact result."""

import pytest

from tests.comparing import group_records, records, select
from tests.scenarios import JOBS, parametrize_job


def _assert_quantile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


@parametrize_job("approx_aqi_quantiles", "large", "copies")
def test_aqi_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    readings = select(
        data_dir,
        """SELECT date_trunc('hour', event_time) AS hour, air_quality_raw AS raw
        FROM telemetry_lake WHERE hour IS NOT NULL AND raw IS NOT NULL""",
    )
    values_by_hour = {
        hour: [reading.raw for reading in group]
        for hour, group in group_records(readings, "hour").items()
    }
    assert len(result) == len(values_by_hour)
    for row in records(result):
        values = values_by_hour[row.hour_start]
        assert (row.readings, row.max_raw) == (len(values), max(values))
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            _assert_quantile(estimate, values, quantile, 0.005)


@parametrize_job("approx_arrival_lag", "large", "copies")
def test_lag_quantile_rank_error_is_within_a_tenth_of_a_percent(result, data_dir):
    messages = select(
        data_dir,
        """-- uses: raw_messages
        SELECT date_trunc('hour', msg_time) AS hour, epoch_us(msg_time) - epoch_us(event_time) AS lag
        FROM raw_messages WHERE event_id IS NOT NULL AND epoch_us(event_time) > 0""",
    )
    lags_by_hour = {
        hour: [message.lag for message in group]
        for hour, group in group_records(messages, "hour").items()
    }
    assert len(result) == len(lags_by_hour)
    for row in records(result):
        assert row.messages == len(lags_by_hour[row.hour_start])
        for estimate, quantile in (
            (row.p50_us, 0.5),
            (row.p95_us, 0.95),
            (row.p99_us, 0.99),
        ):
            _assert_quantile(estimate, lags_by_hour[row.hour_start], quantile, 0.001)


@parametrize_job("approx_cell_coverage", "large", "made_up")
def test_coverage_is_within_five_percent(result, data_dir):
    exact_counts = select(
        data_dir,
        """-- uses: mapped_rows
        SELECT cell_y, cell_x, coalesce(utc_date::VARCHAR, 'all') AS period,
            count(*) AS readings, count(DISTINCT rover_id) AS rovers
        FROM mapped_rows WHERE rover_id IS NOT NULL GROUP BY cell_y, cell_x, ROLLUP (utc_date)""",
    )
    cells = group_records(exact_counts, "cell_y", "cell_x", "period")
    assert len(result) == len(cells)
    for row in records(result):
        (cell,) = cells[row.cell_y, row.cell_x, row.period]
        assert row.readings == cell.readings
        assert row.approx_rovers == pytest.approx(cell.rovers, rel=0.05)


@parametrize_job("approx_chatty_rovers_stream", "large", "restarted")
def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(result, data_dir):
    count_rows = select(
        data_dir,
        "SELECT decode(msg_key) AS key, count(*) AS messages FROM raw_topic GROUP BY ALL",
    )
    counts = {row.key: row.messages for row in count_rows if row.key is not None}
    total = sum(counts.values())
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row.rover_key for row in records(result)
    }
    for row in records(result):
        assert row.total_messages == total
        assert counts[row.rover_key] >= 0.005 * total
        assert abs(row.approx_messages - counts[row.rover_key]) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_counters(
    spark, tmp_path
):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'chatty' WHEN id % 250 = 1 THEN 'talkative' ELSE string(id) END"
    spark.range(300_000).selectExpr(f"binary({key_expr}) AS msg_key").write.parquet(
        str(tmp_path / "raw_topic.parquet")
    )
    (heavy_hitter,) = records(JOBS["approx_chatty_rovers_stream"](spark, str(tmp_path)))
    assert (heavy_hitter.rover_key, heavy_hitter.approx_messages) == (
        "chatty",
        pytest.approx(3000, abs=1500),
    )


def test_coverage_is_accurate_when_cardinality_far_exceeds_sketch_registers(
    spark, tmp_path
):
    constant_columns = (
        "52.2D AS latitude",
        "21D AS longitude",
        "timestamp_seconds(1741500000) AS event_time",
    )
    lake_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS rover_id", *constant_columns
    )
    lake_df.write.parquet(str(tmp_path / "telemetry_lake.parquet"))
    estimates = [
        row.approx_rovers
        for row in records(JOBS["approx_cell_coverage"](spark, str(tmp_path)))
    ]
    assert estimates == pytest.approx([200_000] * 2, rel=0.05)
