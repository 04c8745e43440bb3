"""Slices are evenly sized under data skew, and slice boundaries do not affect ordered operators."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from fleetwake.operators.as_of import as_of_join
from fleetwake.operators.measures import max_measure, min_measure, total
from fleetwake.operators.ordered import (
    deduplicate_ties,
    with_slice_overlap,
    with_previous,
    with_running_aggregate,
    with_session_start,
    with_total,
)
from fleetwake.operators.runs import changes, collapse_runs
from fleetwake.operators.timeline import (
    MAX_SPLIT_POINTS,
    OWN,
    SLICE,
    SLICE_ROWS_SETTING,
    SMALL_INPUT_ROWS,
    Timeline,
    drop_slice_overlap,
)
from fleetwake.operators.trailing import for_windows, with_rolling_aggregates
from tests.comparing import assert_same_rows, group_records, records, collect_rows

_RNG = random.Random(11)
SERIES = {
    key: [
        (time, _RNG.choice([None, 1, 2, 9]) if time % 4000 < 1500 else 5)
        for time in accumulate(
            _RNG.choices([1, 2, 49, 50, 51, 200], k=size), initial=-3000
        )
    ]
    for key, size in {"busy": 500, "": 90, "quiet": 5, "single": 0}.items()
}


@pytest.fixture(scope="module")
def frame(awkward):
    rows = [
        (key, time, value) for key, series in SERIES.items() for time, value in series
    ]
    _RNG.shuffle(rows)
    df = awkward.createDataFrame(rows, "key string, at bigint, value int")
    return df.withColumn("time", F.timestamp_micros("at")).cache()


@pytest.fixture(scope="module")
def timeline(frame):
    timeline = Timeline.of(frame, ["key"], ["time"])
    assert len(timeline.cuts) > 30
    return timeline


@pytest.mark.parametrize(
    "hot_time", ["id * 1000000", "id", "IF(id % 2 = 0, id, id * id)"]
)
def test_hot_key_is_split_evenly_for_any_time_distribution(spark, hot_time):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    df = session.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", f"{hot_time} AS time"
    )
    timeline = Timeline.of(df, ["key"], ["time"])
    slice_sizes = timeline.sliced(df).groupBy(*timeline.slice_keys).count().collect()
    slices_per_key = Counter(row.key for row in slice_sizes)
    assert max(row["count"] for row in slice_sizes) < 20_000
    assert slices_per_key.pop(-1) > 10 and set(slices_per_key.values()) == {1}
    assert not timeline.has_crowded_ties


def test_split_points_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    num_rows = 3 * SMALL_INPUT_ROWS

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(num_rows)
        .mapInArrow(count_rows, "id long")
        .selectExpr("'busy' AS key", "id")
    )
    assert Timeline.of(df, ["key"], ["id"]).cuts and rows_read.value == num_rows


def test_small_input_is_not_split(spark):
    split_counts = [
        len(Timeline.of(spark.range(size), [], ["id"]).cuts)
        for size in (SMALL_INPUT_ROWS, SMALL_INPUT_ROWS + 1)
    ]
    assert split_counts[0] == 0 < split_counts[1]


def test_split_points_are_capped_regardless_of_slice_size(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "1")
    assert (
        MAX_SPLIT_POINTS / 2
        < len(Timeline.of(session.range(200_000), [], ["id"]).cuts)
        <= MAX_SPLIT_POINTS
    )


@pytest.mark.parametrize("copies", [3, 400])
def test_removes_duplicates_and_flags_skewed_ties_for_pre_shuffle_dedup(
    awkward, copies
):
    df = awkward.range(1200).selectExpr(
        "'key' AS key", f"IF(id < {copies}, 0, id) AS time", "-id AS arrival"
    )
    timeline = Timeline.of(df, ["key"], ["time"])
    assert timeline.has_crowded_ties == (copies == 400)
    deduplicated_df = drop_slice_overlap(deduplicate_ties(df, timeline, "arrival"))
    assert_same_rows(
        collect_rows(deduplicated_df),
        [("key", 0, 1 - copies)] + [("key", n, -n) for n in range(copies, 1200)],
    )


def test_slice_overlap_includes_nearest_rows_regardless_of_adjacent_slice_size(
    frame, timeline
):
    overlapped_rows = records(with_slice_overlap(frame, timeline, 25))
    for (key, _), rows in group_records(overlapped_rows, "key", SLICE).items():
        times = [time for time, _ in SERIES[key]]
        own_indices = [times.index(row.at) for row in rows if getattr(row, OWN)]
        assert (
            sorted(row.at for row in rows)
            == times[max(min(own_indices) - 25, 0) : max(own_indices) + 26]
        )


def test_overlap_replicates_each_row_at_most_once_per_direction(frame, timeline):
    overlapped_df = timeline.overlapping(3000, 7000).sliced(frame)
    assert (
        overlapped_df.groupBy("key", "at")
        .agg(F.count(SLICE).alias("slices"))
        .agg(F.max("slices"))
        .first()[0]
        == 3
    )
    assert drop_slice_overlap(overlapped_df).count() == frame.count()


def test_lag_running_aggregates_and_sessions_span_slice_boundaries(frame, timeline):
    df = with_session_start(frame, timeline, 50, "session")
    df = with_running_aggregate(
        with_previous(df, timeline, "value"), timeline, "sum", total("value")
    )
    df = with_running_aggregate(df, timeline, "least", min_measure("value"))
    expected = []
    for key, series in SERIES.items():
        previous = (None, None)
        prior_values = []
        session_start = None
        for time, value in series:
            session_start = (
                time
                if previous[0] is None or time - previous[0] > 50
                else session_start
            )
            expected.append(
                (
                    key,
                    time,
                    *previous,
                    sum(prior_values),
                    min(prior_values, default=None),
                    session_start,
                )
            )
            previous = time, value
            prior_values += [value] * (value is not None)
    assert_same_rows(
        collect_rows(df.select("key", "at", "previous.*", "sum", "least", "session")),
        expected,
    )


def test_totals_cover_all_slices_of_a_key(frame, timeline):
    totals_df = with_total(frame, timeline, "rows", F.lit(1)).select("key", "rows")
    assert_same_rows(
        collect_rows(totals_df),
        [(key, len(series)) for key, series in SERIES.items() for _ in series],
    )


@pytest.mark.parametrize("least_rows", [1, 3])
def test_runs_are_merged_across_slice_boundaries(frame, timeline, least_rows):
    runs_df = collapse_runs(
        frame, timeline, ["at", "value"], changes("value"), least_rows=least_rows
    )
    expected = []
    for key, series in SERIES.items():
        times = [
            [time for time, _ in run]
            for _, run in groupby(series, key=lambda row: row[1])
        ]
        for run, next_run in zip(times, [*times[1:], [None]]):
            expected += [(key, run[0], run[-1], next_run[0], len(run))] * (
                len(run) >= least_rows
            )
    actual_df = runs_df.selectExpr(
        "key", "head.at AS head", "tail.at AS tail", "next.at AS next", "row_count"
    )
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("span, overlap", [(50, 50), (3000, 3000), (50, 0), (9000, 0)])
def test_rolling_windows_include_current_row_and_exclude_far_bound(
    frame, timeline, span, overlap, ahead
):
    measures = {"sum": total("value"), "max": max_measure("value")}
    rolling_df = with_rolling_aggregates(
        frame, timeline.overlapping(overlap, overlap), span, ahead=ahead, **measures
    )
    direction, expected = 1 if ahead else -1, []
    for key, series in SERIES.items():
        for row_time, _ in series:
            window_values = [
                value
                for time, value in series
                if 0 <= (time - row_time) * direction < span and value is not None
            ]
            expected.append(
                (key, row_time, sum(window_values), max(window_values, default=None))
            )
    assert_same_rows(
        collect_rows(drop_slice_overlap(rolling_df).select("key", "at", "sum", "max")),
        expected,
    )


def test_slices_overlap_only_when_window_fits_in_one_task(timeline):
    assert (
        for_windows(timeline, 50).look_back,
        for_windows(timeline, 9000).look_back,
    ) == (50, 0)


def test_as_of_join_handles_ties_nulls_and_timestamp_skew(awkward):
    rng = random.Random(12)
    rows = [
        (
            row_id,
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, 500, rng.randrange(3000)]),
            right_value,
        )
        for row_id, right_value in enumerate(
            [None] * 400 + rng.sample(range(1000), 300)
        )
    ]
    expected = []
    for row_id, key, left_time, _ in rows[:400]:
        candidates = [
            (row[2], row[3])
            for row in rows[400:]
            if None not in (key, left_time, row[2]) and row[1] == key
        ]
        matches = [
            (left_time - right_time, right_value)
            for right_time, right_value in candidates
            if 0 <= left_time - right_time <= 40
        ]
        expected.append((row_id, key, left_time, min(matches)[1] if matches else None))
    df = awkward.createDataFrame(rows, "number int, key string, at bigint, offer int")
    assert_same_rows(collect_rows(as_of_join(df, ["key"], "at", 40, "offer")), expected)
