"""As-of join that sorts both sides together, avoiding a Cartesian product on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.measures import min_measure
from fleetwake.operators.ordered import with_running_aggregate
from fleetwake.operators.timeline import Timeline


def as_of_join(
    df: DataFrame, keys: Sequence[str], order_col: str, tolerance: int, value_col: str
) -> DataFrame:
    """Return each left row with ``value_col`` from the nearest right row at or before it, or null if none matches.

    ``df`` is the union of both sides and is scanned more than once. Left rows are those with a null ``value_col``.
    A match has the same join keys and a bigint ``order_col`` at most ``tolerance`` lower; negate ``order_col``
    for a forward join. Ties are broken by the smallest value. Rows with a null key or ``order_col`` never match.
    """
    is_joinable = " AND ".join(f"{name} IS NOT NULL" for name in [*keys, order_col])
    tagged_df = df.where(f"{value_col} IS NULL OR {is_joinable}").selectExpr(
        "*", f"{value_col} IS NULL AS _asks", "hash(*) AS _salt"
    )
    timeline = Timeline.of(tagged_df, keys, [order_col, "_asks", "_salt"])
    nearest_match = min_measure(
        F.expr(f"IF(_asks, NULL, struct(-{order_col} AS countdown, {value_col}))")
    )
    match_sql = f"IF({order_col} + _nearest.countdown <= {tolerance}, _nearest.{value_col}, NULL) AS {value_col}"
    return (
        with_running_aggregate(tagged_df, timeline, "_nearest", nearest_match)
        .where("_asks")
        .selectExpr(*(match_sql if name == value_col else name for name in df.columns))
    )
