"""Window functions over a key's full history, computed per slice.

Each slice of a split key is joined to one summary row for the preceding slices. Results remain
partitioned by slice and sorted, so any number of these operators can share a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.functions.times import micros_between
from fleetwake.operators.measures import Measure
from fleetwake.operators.timeline import OWN, SLICE, Timeline
from fleetwake.operators.winners import first_per_key


def deduplicate_ties(df: DataFrame, timeline: Timeline, *tiebreakers: str) -> DataFrame:
    """Deduplicate on the key and order columns, keeping the first row by ``tiebreakers``, then the other columns.

    Heavily duplicated input is reduced map-side, before any shuffle. Otherwise, duplicates are dropped
    after the sort that is needed downstream anyway, which saves a shuffle.
    """
    if timeline.has_crowded_ties:
        return timeline.sliced(
            first_per_key(df, [*timeline.order, *timeline.keys], *tiebreakers)
        )
    sort_key = struct_of(*timeline.order)
    slice_window = timeline.in_slice(
        *tiebreakers, *(name for name in df.columns if name not in timeline.keys)
    )
    marked_df = timeline.sliced(df).withColumn(
        "_is_tied", F.lag(sort_key).over(slice_window).eqNullSafe(sort_key)
    )
    return marked_df.where("NOT _is_tied").drop("_is_tied")


def with_running_aggregate(
    df: DataFrame, timeline: Timeline, output_column: str, measure: Measure
) -> DataFrame:
    """Add ``measure`` over the key's preceding rows. The ordering must have no ties that affect the result."""
    preceding_window = timeline.in_slice().rowsBetween(Window.unboundedPreceding, -1)
    return _aggregate_across_slices(
        df,
        timeline,
        output_column,
        measure,
        measure.aggregate(measure.value).over(preceding_window),
    )


def with_previous(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with the order columns and ``columns`` of the key's previous row, or null."""
    row = struct_of(*timeline.order, *columns)
    last_row = Measure(row, F.max, F.coalesce)
    return _aggregate_across_slices(
        df, timeline, "previous", last_row, F.lag(row).over(timeline.in_slice())
    )


def with_session_start(
    df: DataFrame, timeline: Timeline, max_gap: int, output_column: str
) -> DataFrame:
    """Add each row's session start time. Consecutive rows at most ``max_gap`` microseconds apart share a session."""
    time = F.col(timeline.order[0])
    slice_window = timeline.in_slice()
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    sliced_df = timeline.sliced(df)
    marked_df = sliced_df.withColumn(
        "_opening",
        F.when(micros_between(F.lag(time).over(slice_window), time) > max_gap, time),
    )
    sessions_df = marked_df.withColumns(
        {
            output_column: F.max("_opening").over(running_window),
            "_first": F.min(time).over(running_window),
        }
    )
    if timeline.cuts:
        key_window = Window.partitionBy(*timeline.keys).orderBy(SLICE)
        continues_session = (
            micros_between(F.lag("_last").over(key_window), "_first") <= max_gap
        ).eqNullSafe(True)
        previous_start = F.max(F.coalesce("_opening", "_own")).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # One row per slice of a split key, holding the session start of the slice's first row.
        carry_df = (
            marked_df.where(timeline.is_cut())
            .groupBy(*timeline.slice_keys)
            .agg(
                F.min(time).alias("_first"),
                F.max(time).alias("_last"),
                F.max("_opening").alias("_opening"),
            )
            .withColumn("_own", F.when(~continues_session, F.col("_first")))
            .select(
                *timeline.slice_keys, F.coalesce("_own", previous_start).alias("_carry")
            )
        )
        sessions_df = sessions_df.join(
            F.broadcast(carry_df), timeline.slice_keys, "left"
        )
        sessions_df = sessions_df.withColumn("_first", F.coalesce("_carry", "_first"))
    return sessions_df.select(
        *sliced_df.columns, F.coalesce(output_column, "_first").alias(output_column)
    )


def with_slice_overlap(df: DataFrame, timeline: Timeline, num_rows: int) -> DataFrame:
    """Slice ``df`` and extend each slice with copies of the ``num_rows`` rows before and after it."""
    sliced_df = timeline.sliced(df)
    if not timeline.cuts:
        return sliced_df
    is_interior = F.lag(OWN, num_rows).over(timeline.in_slice()) & F.lead(
        OWN, num_rows
    ).over(timeline.in_slice())
    boundary_df = (
        sliced_df.where(timeline.is_cut())
        .withColumn("_is_inner", is_interior)
        .where("_is_inner IS NULL")
    )
    overlap_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(*timeline.order)
        .rowsBetween(-num_rows, num_rows)
    )
    target_slices_df = boundary_df.withColumn(
        "_others",
        F.array_except(F.collect_set(SLICE).over(overlap_window), F.array(SLICE)),
    )
    overlap_df = target_slices_df.withColumn(SLICE, F.explode("_others")).withColumn(
        OWN, F.lit(False)
    )
    return sliced_df.unionByName(overlap_df.select(sliced_df.columns))


def with_total(
    df: DataFrame, timeline: Timeline, output_column: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over all rows of the key as ``output_column``."""
    key_total = Measure(
        value, F.sum, lambda slice_sum, key_sum: F.coalesce(key_sum, slice_sum)
    )
    slice_total = F.sum(value).over(Window.partitionBy(*timeline.slice_keys))
    return _aggregate_across_slices(
        df,
        timeline,
        output_column,
        key_total,
        slice_total,
        up_to=Window.unboundedFollowing,
    )


def _aggregate_across_slices(
    df: DataFrame,
    timeline: Timeline,
    output_column: str,
    measure: Measure,
    slice_result: Column,
    up_to: int = -1,
) -> DataFrame:
    """Add ``slice_result`` combined with ``measure`` over the key's slices through relative offset ``up_to``."""
    sliced_df = timeline.sliced(df)
    if not timeline.cuts:
        return sliced_df.withColumn(output_column, slice_result)
    key_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    # Safe to broadcast: one row per slice of a split key, so at most two per boundary, and the timeline caps boundaries.
    carry_df = (
        sliced_df.where(timeline.is_cut())
        .groupBy(*timeline.slice_keys)
        .agg(measure.aggregate(measure.value).alias("_carry"))
        .withColumn("_carry", measure.aggregate("_carry").over(key_window))
    )
    return (
        sliced_df.withColumn(output_column, slice_result)
        .join(F.broadcast(carry_df), timeline.slice_keys, "left")
        .selectExpr(*sliced_df.columns, output_column, "_carry")
        .withColumn(output_column, measure.combine(output_column, "_carry"))
        .drop("_carry")
    )
