"""Time helpers for streaming jobs. Broker timestamps serve as the clock, so replays are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.times import (
    MINUTE,
    TimestampLike,
    as_timestamp,
    seconds_to_micros,
    micros_between,
)

# Event-time jobs ignore events whose event time and arrival time differ by more than this, in either direction.
CLOCK_TOLERANCE_SECONDS = 10 * MINUTE


def filter_arrived_by(messages: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return messages that arrived at or before ``as_of``."""
    return messages.where(F.col("msg_time") <= as_timestamp(as_of))


def max_arrival_time(batch: DataFrame) -> Column:
    """Return the batch's maximum ``msg_time`` as a literal, or null if the batch is empty."""
    return _collect_time_literal(batch, F.max("msg_time"))


def min_arrival_time(batch: DataFrame) -> Column:
    """Return the batch's minimum ``msg_time`` as a literal, or null if the batch is empty."""
    return _collect_time_literal(batch, F.min("msg_time"))


def expires_after_batch(batch: DataFrame) -> Column:
    """Check whether a row has yet to reach ``expires_at`` as of the batch's latest arrival time."""
    return ~(F.col("expires_at") <= max_arrival_time(batch)).eqNullSafe(True)


def min_partition_watermark(batch: DataFrame) -> DataFrame:
    """Return a single row with the minimum of the batch's per-partition maximum ``msg_time`` values."""
    return (
        batch.groupBy("partition_id")
        .agg(F.expr("max(msg_time) AS reached"))
        .selectExpr("min(reached) AS msg_time")
    )


def _collect_time_literal(batch: DataFrame, agg_expr: Column) -> Column:
    return F.timestamp_micros(
        F.lit(batch.select(F.unix_micros(agg_expr)).first()[0]).cast("long")
    )


def is_within_clock_tolerance() -> Column:
    """Check whether the event time is non-null and within the clock skew tolerance of the arrival time."""
    return (
        F.abs(micros_between("event_time", "msg_time"))
        <= seconds_to_micros(CLOCK_TOLERANCE_SECONDS)
    ).eqNullSafe(True)


def in_batch_time_range(
    batch: DataFrame, time: str, margin_seconds: float = 0
) -> Column:
    """Check whether the ``time`` column is within the batch's min/max range, extended by the margin on both sides.

    The bounds are literals, so predicate pushdown skips Parquet data outside the range. Looking up earlier
    rows this way needs no watermark, so no data is lost however far one partition lags behind another.
    """
    margin_micros = seconds_to_micros(margin_seconds)
    bounds = batch.select(
        F.unix_micros(F.min(time)) - margin_micros,
        F.unix_micros(F.max(time)) + margin_micros,
    ).first()
    return F.col(time).between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    )
