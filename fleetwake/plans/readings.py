"""Deduplicated per-rover time series from the lake, the input to all order-dependent analyses."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.geo import is_valid_position
from fleetwake.functions.times import (
    is_after_epoch,
    seconds_to_micros,
    micros_between,
    seconds_between,
)
from fleetwake.operators.ordered import deduplicate_ties, with_previous
from fleetwake.operators.timeline import Timeline

# The lake does not store offsets, so these columns approximate arrival order.
LAKE_ARRIVAL_ORDER = ("kafka_timestamp", "event_id")

# A gap between reports longer than this counts as an outage.
CONTACT_GAP_SECONDS = 30

OverlapStrategy = Callable[[Timeline], Timeline]


class ReadingSeries(NamedTuple):
    """One row per rover and event time, partitioned into the slices of ``timeline``."""

    rows: DataFrame
    timeline: Timeline


def has_rover_and_event_time() -> Column:
    """Check that a row has a non-null ``rover_id`` and an event time after the epoch."""
    return F.isnotnull("rover_id") & is_after_epoch("event_time")


def timed_rows(lake: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``rover_id`` and an event time after the epoch."""
    return lake.where(has_rover_and_event_time())


def readings(
    lake: DataFrame, *columns: str, lending: OverlapStrategy | None = None
) -> ReadingSeries:
    """Select ``columns`` from the first arrival per ``rover_id`` and ``event_time``, deduplicating redeliveries.

    ``lending`` adds overlap between slices, for analyses that need more than the previous reading.
    """
    rows = timed_rows(lake).selectExpr(
        *dict.fromkeys(["rover_id", "event_time", *LAKE_ARRIVAL_ORDER, *columns])
    )
    timeline = Timeline.of(rows, ["rover_id"], ["event_time"])
    if lending:
        timeline = lending(timeline)
    deduplicated = deduplicate_ties(rows, timeline, *LAKE_ARRIVAL_ORDER)
    return ReadingSeries(
        deduplicated.drop(
            *(name for name in LAKE_ARRIVAL_ORDER if name not in columns)
        ),
        timeline,
    )


def positions(
    lake: DataFrame, *columns: str, lending: OverlapStrategy | None = None
) -> ReadingSeries:
    """Return :func:`readings` for rows with a valid ``latitude`` and ``longitude``."""
    return readings(
        lake.where(is_valid_position()),
        "latitude",
        "longitude",
        *columns,
        lending=lending
    )


def with_previous_reading(
    series: ReadingSeries, *columns: str, within_seconds: float | None = None
) -> DataFrame:
    """Add ``previous``, a struct of the rover's previous reading, and ``elapsed_seconds`` since it.

    Both are null for a rover's first reading, and when the gap exceeds ``within_seconds``.
    """
    lagged = with_previous(*series, *columns)
    if within_seconds is not None:
        is_recent = micros_between(
            "previous.event_time", "event_time"
        ) <= seconds_to_micros(within_seconds)
        lagged = lagged.withColumn("previous", F.when(is_recent, F.col("previous")))
    return lagged.withColumn(
        "elapsed_seconds", seconds_between("previous.event_time", "event_time")
    )


def seconds_driven() -> Column:
    """Return the driving time for a step: ``elapsed_seconds``, or 0 if ``previous.is_alive`` is false."""
    return F.expr("IF(previous.is_alive <=> false, 0, elapsed_seconds)")
