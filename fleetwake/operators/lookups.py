"""Join strategy selection for a lookup table (one row per key) when the other side may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

_OVERHEAD_BYTES_PER_ROW = 32


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a Spark job to estimate its size as JSON."""
    size_sql = (
        f"zeroifnull(sum(octet_length(to_json(struct(*))) + {_OVERHEAD_BYTES_PER_ROW}))"
    )
    return df.selectExpr(size_sql).first()[0] <= max_bytes


def broadcast_or_shuffle(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return ``df`` with a broadcast hint if it is small enough, or a rebalance hint otherwise.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle, so
    a large DataFrame is reshuffled even if an earlier aggregation already partitioned it.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df.hint("rebalance")
