"""Exact, parallel evaluation of rules that compare each row with the last accepted row.

Cooldowns, expiring state and outlier filters all follow this pattern and appear inherently sequential.
However, the last accepted row, or *anchor*, at the end of a slice must be a *terminal row*: one that accepts
none of the slice's later rows. Anchors also expire after a horizon. This allows a four-step algorithm:

1. Replicate each slice's terminal rows to the later slices within their horizon.
2. Compute each slice's exit anchor for every possible entry anchor.
3. Scan each key's slices in order, a few rows per slice, to resolve the actual entry anchors.
4. Mark the accepted rows in each slice, starting from its resolved entry anchor.

Most keys fit in a single slice and need only the last step.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.operators.groups import (
    extend_schema,
    group_bounds,
    map_sorted_groups,
    values,
)
from fleetwake.operators.timeline import OWN, SLICE, Timeline, drop_slice_overlap

# finder(rows, start, stop)[i] is the first row in start[i]..stop[i]-1 that anchor i accepts, or stop[i].
SuccessorFinder = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

# A terminal row's ID stores its offset within the slice in this many bits, below the low bits of the slice number.
_ROW_OFFSET_BITS = 40


def mark_accepted_rows(
    df: DataFrame,
    timeline: Timeline,
    horizon: int,
    finder: SuccessorFinder | None = None,
) -> DataFrame:
    """Add ``is_accepted`` and ``anchor_time``, the timestamp of the last accepted row before each row.

    A key's first row is accepted, as is any row at least ``horizon`` microseconds after its anchor. Within the
    horizon, ``finder`` decides; without a finder, those rows are rejected. ``timeline`` must be ordered by time,
    with no ties between distinct rows. If most rows are terminal, slice boundaries should be a horizon apart.
    """
    if horizon <= 0:
        raise ValueError("the horizon must be positive")
    time = timeline.order[0]
    link = partial(_link_successors, time_column=time, horizon=horizon, finder=finder)
    sliced_df = timeline.sliced(df)
    base_df = drop_slice_overlap(sliced_df)

    def map_slices(
        input_df: DataFrame, func: Callable[..., pa.Table], schema: StructType
    ) -> DataFrame:
        return map_sorted_groups(
            input_df,
            timeline.slice_keys,
            timeline.order,
            partial(func, link=link),
            schema,
        )

    if timeline.cuts:
        split_df = sliced_df.where(timeline.is_cut())
        overlap_df = timeline.lent_onward(
            map_slices(
                split_df, _find_terminal_rows, extend_schema(split_df, "_name bigint")
            ),
            horizon,
        )
        exit_anchors_df = map_slices(
            split_df.unionByName(overlap_df, allowMissingColumns=True),
            partial(_compute_exit_anchors, horizon=horizon),
            extend_schema(
                split_df, "_name bigint, _entered_with bigint, _outlasted_until bigint"
            ),
        )
        # Safe to broadcast: at most one row per slice boundary, and the timeline caps the number of boundaries.
        entry_anchors_df = map_sorted_groups(
            exit_anchors_df,
            timeline.keys,
            [SLICE],
            partial(_resolve_entry_anchors, time=time),
            split_df.schema,
        )
        entry_anchors_df = entry_anchors_df.select(
            *timeline.slice_keys, F.struct(*split_df.columns).alias("_entry")
        )
        sliced_df = sliced_df.join(
            F.broadcast(entry_anchors_df), timeline.slice_keys, "left"
        ).select(*split_df.columns, "_entry")
    schema = extend_schema(base_df, "is_accepted boolean, anchor_time bigint")
    marked_df = map_slices(
        sliced_df, partial(_mark_accepted_in_slices, columns=base_df.columns), schema
    )
    return marked_df.withColumn("anchor_time", F.timestamp_micros("anchor_time"))


def build_segment_tree(numbers: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Build a min or max segment tree with ``reducer``, in heap layout: node n has children 2n and 2n + 1."""
    levels = [
        np.pad(numbers, (0, (1 << len(numbers).bit_length()) - len(numbers)), "edge")
    ]
    while len(levels[-1]) > 1:
        levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def find_first_matching(
    may_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rows: int,
    start: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each search's first matching index in ``[start, stop)``, or ``stop`` if there is none.

    ``may_match(searches, nodes)`` reports whether a node of a :func:`build_segment_tree` tree over ``rows``
    rows could contain a match, and must be exact for leaves. Subtrees that cannot match are skipped.
    """
    num_leaves = 1 << rows.bit_length()
    matches = stop.copy()
    searches = np.flatnonzero(start < stop)
    cursor = start[searches]
    level = np.zeros(len(searches), np.int64)
    while searches.size:
        is_candidate = may_match(searches, (num_leaves + cursor) >> level)
        is_match = is_candidate & (level == 0)
        matches[searches[is_match]] = cursor[is_match]
        cursor = np.where(is_candidate, cursor, cursor + (1 << level))
        level = np.where(is_candidate, level - 1, level + ((cursor >> level) % 2 == 0))
        is_active = ~is_match & (cursor < stop[searches])
        searches = searches[is_active]
        cursor = cursor[is_active]
        level = level[is_active]
    return matches


def find_first_greater(
    numbers: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Use block maxima to find each number's next greater element in ``[start, stop)``; return its index or ``stop``."""
    num_levels = len(numbers).bit_length()
    maxima = [
        np.pad(
            numbers,
            (0, (1 << num_levels) - len(numbers)),
            constant_values=np.iinfo(numbers.dtype).max,
        )
    ]
    while len(maxima) < num_levels:
        maxima.append(maxima[-1].reshape(-1, 2).max(axis=1))
    cursor = start.copy()
    for level in range(num_levels):
        is_right_child = cursor % (2 << level) == 1 << level
        cursor[is_right_child & (maxima[level][cursor >> level] <= numbers)] += (
            1 << level
        )
    for level in reversed(range(num_levels)):
        is_aligned = cursor % (1 << level) == 0
        cursor[is_aligned & (maxima[level][cursor >> level] <= numbers)] += 1 << level
    return np.minimum(cursor, stop)


class _SuccessorLinks(NamedTuple):
    """Links for a batch of slices. Slice ``g`` has overlap rows from ``start[g]`` and owns ``first_own[g]..end[g]-1``."""

    time: np.ndarray
    successor: np.ndarray
    start: np.ndarray
    first_own: np.ndarray
    end: np.ndarray


def _link_successors(
    rows: pa.Table,
    group: np.ndarray,
    time_column: str,
    horizon: int,
    finder: SuccessorFinder | None,
) -> _SuccessorLinks:
    """Link each row to the next non-overlap row it would accept as the anchor, or to the end of its slice."""
    time = values(rows, time_column)
    start, end = group_bounds(group)
    first_own = end - np.add.reduceat(values(rows, OWN), start, dtype=np.int64)
    gaps = np.diff(time, prepend=0).clip(max=horizon)
    gaps[start] = horizon
    cumulative_gaps = np.cumsum(gaps)
    successor = np.maximum(
        np.searchsorted(cumulative_gaps, cumulative_gaps + horizon), first_own[group]
    )
    if finder:
        successor = finder(
            rows, np.maximum(np.arange(len(time)) + 1, first_own[group]), successor
        )
    return _SuccessorLinks(time, successor, start, first_own, end)


def _row_ids(rows: pa.Table, group: np.ndarray, first_own: np.ndarray) -> np.ndarray:
    return (
        (values(rows, SLICE) << _ROW_OFFSET_BITS)
        + np.arange(len(group))
        - first_own[group]
    )


def _find_terminal_rows(
    rows: pa.Table, group: np.ndarray, link: Callable[..., _SuccessorLinks]
) -> pa.Table:
    _, successor, _, first_own, end = link(rows, group)
    return rows.append_column(
        "_name", pa.array(_row_ids(rows, group, first_own))
    ).filter(successor >= end[group])


def _compute_exit_anchors(
    rows: pa.Table,
    group: np.ndarray,
    link: Callable[..., _SuccessorLinks],
    horizon: int,
) -> pa.Table:
    """Return each slice's default exit anchor (assuming no entry anchor), plus any exceptions.

    Normally, an entry anchor at or before ``_outlasted_until`` expires within the slice and yields the default exit,
    while a later one accepts nothing and carries over. For exceptions, ``_entered_with`` holds the entry anchor's ID.
    """
    time, successor, _, first_own, end = link(rows, group)
    index = np.arange(len(time))
    last_accepted = np.where(successor < end[group], successor, index)
    while not np.array_equal(compressed := last_accepted[last_accepted], last_accepted):
        last_accepted = compressed
    has_own_rows = first_own < end
    default_exit = last_accepted[np.minimum(first_own, end - 1)]
    expiry_cutoff = time[end - 1] - horizon
    expected_exit = np.where(time <= expiry_cutoff[group], default_exit[group], index)
    exceptions = np.flatnonzero(
        has_own_rows[group]
        & (index < first_own[group])
        & (last_accepted != expected_exit)
    )
    exits = np.concatenate([default_exit[has_own_rows], last_accepted[exceptions]])
    entry_ids = pa.chunked_array(
        [
            pa.nulls(has_own_rows.sum(), pa.int64()),
            *rows["_name"].take(exceptions).chunks,
        ]
    )
    return (
        rows.drop_columns("_name")
        .take(exits)
        .append_column("_name", pa.array(_row_ids(rows, group, first_own)[exits]))
        .append_column("_entered_with", entry_ids)
        .append_column("_outlasted_until", pa.array(expiry_cutoff[group[exits]]))
    )


def _resolve_entry_anchors(outcomes: pa.Table, key: np.ndarray, time: str) -> pa.Table:
    """Return the actual entry anchor of every slice except each key's first, as an overlap row of that slice."""
    times, row_ids, expiry_cutoffs, slice_ids = (
        values(outcomes, name) for name in (time, "_name", "_outlasted_until", SLICE)
    )
    entry_ids = outcomes["_entered_with"].to_pylist()
    anchors, target_slices = [], []
    for key_rows in map(range, *group_bounds(key)):
        anchor = None
        for slice_id, slice_rows in groupby(key_rows, slice_ids.__getitem__):
            exits = {entry_ids[row]: row for row in slice_rows}
            if anchor is None:
                anchor = exits[None]
                continue
            anchors.append(anchor)
            target_slices.append(slice_id)
            anchor = exits.get(
                row_ids[anchor],
                exits[None] if times[anchor] <= expiry_cutoffs[exits[None]] else anchor,
            )
    entry_rows = outcomes.drop_columns(
        ["_name", "_entered_with", "_outlasted_until"]
    ).take(pa.array(anchors, pa.int64()))
    overrides = {
        SLICE: np.array(target_slices, np.int64),
        OWN: np.zeros(len(target_slices), bool),
    }
    return pa.table(dict(zip(entry_rows.column_names, entry_rows.columns)) | overrides)


def _prepend_entry_rows(
    rows: pa.Table, group: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Prepend to each slice the anchor row stored in its ``_entry`` column, if any."""
    start = group_bounds(group)[0]
    start = start[rows["_entry"].is_valid().to_numpy()[start]]
    own_rows = rows.drop_columns("_entry")
    entry_rows = pa.Table.from_arrays(
        rows["_entry"].take(start).flatten(), schema=own_rows.schema
    )
    order = np.insert(
        np.arange(len(own_rows)), start, len(own_rows) + np.arange(len(start))
    )
    return pa.concat_tables([own_rows, entry_rows]).take(order), np.insert(
        group, start, group[start]
    )


def _mark_accepted_in_slices(
    rows: pa.Table,
    group: np.ndarray,
    link: Callable[..., _SuccessorLinks],
    columns: list[str],
) -> pa.Table:
    if "_entry" in rows.column_names:
        rows, group = _prepend_entry_rows(rows, group)
    time, successor, start, _, end = link(rows, group)
    is_accepted = np.zeros(len(time), dtype=bool)
    next_row = successor.tolist()
    for row, stop in zip(start.tolist(), end.tolist()):
        while row < stop:
            is_accepted[row] = True
            row = next_row[row]
    anchor = np.concatenate(
        [
            [-1],
            np.maximum.accumulate(np.where(is_accepted, np.arange(len(time)), -1))[:-1],
        ]
    )
    return (
        rows.select(columns)
        .append_column("is_accepted", pa.array(is_accepted))
        .append_column(
            "anchor_time", pa.array(time[anchor], mask=anchor < start[group])
        )
        .filter(rows[OWN])
    )
