"""Deduplicate to one row per key, using partial aggregation to reduce rows before the shuffle.

Ties in the sort order are broken by the remaining columns, so results are deterministic across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    totals: Sequence[Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct_of(*order, *non_key_cols)).alias("_winner"), *totals
    )
    select_exprs = [
        name if name in keys else f"_winner.{name} AS {name}" for name in df.columns
    ]
    return aggregated_df.selectExpr(
        *select_exprs, *aggregated_df.columns[len(keys) + 1 :]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row per key by ``order``, appending the ``totals`` aggregates over all the key's rows."""
    return _select_row_per_key(df, keys, order, F.min, totals)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the last row per key by ``order``, appending the ``totals`` aggregates over all the key's rows."""
    return _select_row_per_key(df, keys, order, F.max, totals)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time: str, arrival_order: Sequence[str]
) -> DataFrame:
    """Return the row with the latest ``time`` per key, breaking ties by the first in ``arrival_order``.

    This is equivalent to upserting rows in arrival order and updating only when a row is strictly newer.
    """
    with_age_df = df.withColumn("_age", F.expr(f"-unix_micros({time})"))
    return first_per_key(with_age_df, keys, "_age", *arrival_order).drop("_age")
