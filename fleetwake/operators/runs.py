"""Find runs of consecutive rows (gaps and islands) in one pass, without collecting a key in one task.

Each slice aggregates its rows into run segments. Interior segments are already complete runs.
Only the first and last segment of each slice need to be merged with those of the key's other slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.operators.timeline import SLICE, Timeline

BreakPredicate = Callable[[Column, Column], Column]

# Helper column that identifies a segment by the position of its first row.
RUN_SEGMENT_COLUMN = "_piece"


def changes(column: str) -> BreakPredicate:
    """Return a predicate that starts a new run whenever the value of ``column`` changes."""
    return lambda previous, current: ~previous[column].eqNullSafe(current[column])


def collapse_runs(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    is_break: BreakPredicate,
    *,
    least_rows: int = 1,
    piece_measures: Sequence[Column] = (),
    run_measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys, ``row_count``, ``head``, ``tail`` and ``next`` for each run of at least ``least_rows`` rows.

    The three structs hold the order columns and ``columns`` of the run's first row, its last row, and the
    following row (null if none). ``is_break(previous, current)`` takes two such structs and must return
    a non-null boolean: whether ``current`` starts a new run. ``piece_measures`` aggregate rows into segments;
    ``run_measures`` aggregate those results and can also use each segment's ``piece_rows`` and the run's ``head``.
    The first order column must be unique within each key.
    """
    merge_window = Window.partitionBy("_lane", *timeline.keys).orderBy(
        RUN_SEGMENT_COLUMN
    )
    starts_run = F.expr("NOT _opens_slice OR _before IS NULL") | is_break(
        F.col("_before"), F.col("_head")
    )
    run_head = F.last(F.when(starts_run, F.col("_head")), ignorenulls=True)
    return (
        _pieces(df, timeline, columns, is_break, piece_measures)
        .withColumn(
            "_lane", F.expr(f"IF(_opens_slice OR _next IS NULL, NULL, {SLICE})")
        )
        .where(f"_lane IS NULL OR piece_rows >= {least_rows:d}")
        .withColumns(
            {
                "_before": F.lag("_tail").over(merge_window),
                "_next": F.coalesce("_next", F.lead("_head").over(merge_window)),
            }
        )
        .withColumn(
            "head",
            run_head.over(merge_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("_lane", *timeline.keys, "head")
        .agg(
            F.expr("max(_tail) AS tail"),
            F.expr(f"max_by(_next, {RUN_SEGMENT_COLUMN}) AS next"),
            F.expr("sum(piece_rows) AS row_count"),
            *run_measures,
        )
        .where(f"row_count >= {least_rows:d}")
        .drop("_lane")
    )


def _pieces(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    is_break: BreakPredicate,
    measures: Sequence[Column],
) -> DataFrame:
    slice_window = timeline.in_slice()
    segment_start = F.when(
        F.isnull("_before") | is_break(F.col("_before"), F.col("_row")),
        F.expr(timeline.positions[0]),
    )
    return (
        timeline.sliced(df)
        .withColumn("_row", struct_of(*timeline.order, *columns))
        .withColumn("_before", F.lag("_row").over(slice_window))
        .withColumn(
            RUN_SEGMENT_COLUMN,
            F.max(segment_start).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .selectExpr("* EXCEPT (_before)", "_before IS NULL AS _opens_slice")
        .groupBy(*timeline.slice_keys, RUN_SEGMENT_COLUMN)
        .agg(
            F.expr("min(_row) AS _head"),
            F.expr("max(_row) AS _tail"),
            F.expr("max(_opens_slice) AS _opens_slice"),
            F.expr("count(*) AS piece_rows"),
            *measures,
        )
        .withColumn(
            "_next",
            F.lead("_head").over(
                Window.partitionBy(*timeline.slice_keys).orderBy(RUN_SEGMENT_COLUMN)
            ),
        )
    )
