"""Check that parallel evaluation of rules that depend on the last accepted row matches a sequential loop."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwake.operators.chain import (
    build_segment_tree,
    find_first_greater,
    find_first_matching,
    mark_accepted_rows,
)
from fleetwake.operators.groups import values
from fleetwake.operators.timeline import Timeline
from tests.comparing import assert_same_rows, collect_rows


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 70), st.integers(0, 70)),
        min_size=1,
        max_size=70,
    )
)
def test_both_searches_find_first_greater_value(cases):
    numbers, offset, width = np.array(cases).T
    start = np.minimum(np.arange(len(cases)) + offset, len(cases))
    stop = np.minimum(start + width, len(cases))
    expected = [
        next(
            (i for i in range(start[anchor], stop[anchor]) if numbers[i] > number),
            stop[anchor],
        )
        for anchor, number in enumerate(numbers)
    ]
    assert find_first_greater(numbers, start, stop).tolist() == expected
    max_tree = build_segment_tree(numbers, np.maximum)
    actual = find_first_matching(
        lambda anchor, node: max_tree[node] > numbers[anchor], len(numbers), start, stop
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("horizon", [1, 20, 300])
@pytest.mark.parametrize("greater_wins", [False, True])
def test_accepted_rows_match_sequential_scan_across_partition_boundaries(
    awkward, horizon, greater_wins
):
    rng = random.Random(horizon)
    rows, expected = [], []
    for key, size in {"busy": 900, "other": 200, "single": 1}.items():
        last_accepted = None
        for sequence_no, time in enumerate(
            accumulate(rng.choices([0, 1, 1, 3, 7, 19, 20] * 9 + [900], k=size))
        ):
            value = rng.randrange(50)
            is_accepted = (
                last_accepted is None
                or time - last_accepted[0] >= horizon
                or (greater_wins and value > last_accepted[1])
            )
            rows.append((key, time, sequence_no, value))
            expected.append(
                (*rows[-1], is_accepted, last_accepted and last_accepted[0])
            )
            last_accepted = (time, value) if is_accepted else last_accepted
    rng.shuffle(rows)
    df = awkward.createDataFrame(
        rows, "key string, time bigint, serial int, value bigint"
    )
    df = df.withColumn("time", F.timestamp_micros("time"))
    timeline = Timeline.of(df, ["key"], ["time", "serial"])

    def find_greater(table, start, stop):
        return find_first_greater(values(table, "value"), start, stop)

    assert len(timeline.cuts) > 20
    for partitioning in (timeline, timeline.spaced(horizon)):
        marked_df = mark_accepted_rows(
            df, partitioning, horizon, find_greater if greater_wins else None
        )
        assert_same_rows(collect_rows(marked_df), expected)
