"""Sliding-window aggregates whose cost is independent of the number of rows per window.

Spark recomputes a sliding range frame for each row, which is quadratic for a key that reports in
dense bursts. With blocks exactly one window long, each window is a prefix of the current block
plus a suffix of the previous block, and both are running aggregates (van Herk, 1992).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.operators.measures import Measure
from fleetwake.operators.ordered import with_running_aggregate
from fleetwake.operators.timeline import Timeline, drop_slice_overlap
from fleetwake.workspace import checkpoint_to_parquet


def for_windows(timeline: Timeline, back: int, ahead: int = 0) -> Timeline:
    """Add slice overlap to cover each row's full window, unless a single window is too large for a task."""
    return (
        timeline
        if timeline.is_crowded(max(back, ahead))
        else timeline.overlapping(back, ahead)
    )


def with_rolling_aggregates(
    df: DataFrame,
    timeline: Timeline,
    span: int,
    *,
    ahead: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add each measure per key over ``(position - span, position]``, or ``[position, position + span)`` if ``ahead``.

    Positions must be unique within a key. The result is sliced. If the slices overlap by ``span``,
    no additional shuffle is needed.
    """
    position = f"-{timeline.positions[0]}" if ahead else timeline.positions[0]
    input_df = timeline.sliced(df)
    if not timeline.cuts or span <= (
        timeline.look_ahead if ahead else timeline.look_back
    ):
        aggregated_df = _aggregate_whole_blocks(
            _blocks(input_df, position, span), timeline.slice_keys, measures
        )
        return aggregated_df.select(*input_df.columns, *measures)
    input_df = drop_slice_overlap(input_df)
    aggregated_df = _aggregate_sliced_blocks(
        _blocks(input_df, position, span), timeline.keys, measures
    )
    return timeline.sliced(aggregated_df.select(*input_df.columns, *measures))


def _blocks(df: DataFrame, position: str, span: int) -> DataFrame:
    """Assign each row to a block and copy it into the next block at the position where it leaves the window."""
    return (
        df.selectExpr("*", "explode(array(false, true)) AS _is_copy")
        .selectExpr("*", f"{position} + IF(_is_copy, {span}, 0) AS _at")
        .selectExpr("*", f"_at - pmod(_at, {span}) AS _block")
    )


def _aggregate_whole_blocks(
    blocks_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    block_window = Window.partitionBy("_block", *keys)
    prefix_window = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_copy = F.col("_is_copy")
    agg_exprs = {
        name: combine(
            aggregate(F.when(~is_copy, value)).over(prefix_window),
            aggregate(F.when(is_copy, value)).over(suffix_window),
        )
        for name, (value, aggregate, combine) in measures.items()
    }
    return blocks_df.withColumns(agg_exprs).where(~is_copy)


def _aggregate_sliced_blocks(
    blocks_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute and combine the prefix and suffix aggregates, slicing oversized blocks like hot keys."""
    block_keys = ["_block", *keys]
    is_copy = F.col("_is_copy")
    df = checkpoint_to_parquet(blocks_df.withColumn("_countdown", -F.col("_at")))
    backward = Timeline.of(df, block_keys, ["_countdown", "_is_copy"])
    for name, measure in measures.items():
        df = with_running_aggregate(
            df, backward, name, measure._replace(value=F.when(is_copy, measure.value))
        )

    df = checkpoint_to_parquet(drop_slice_overlap(df).where(~is_copy))
    forward = Timeline.of(df, block_keys, ["_at"])
    for name, measure in measures.items():
        combined = measure.combine(name, measure.combine("_earlier", measure.value))
        df = (
            with_running_aggregate(df, forward, "_earlier", measure)
            .withColumn(name, combined)
            .drop("_earlier")
        )
    return drop_slice_overlap(df)
