"""Track cleaning: filter position outliers and resample all rovers onto a common time grid."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import METERS_PER_DEGREE, max_plausible_distance_meters
from fleetwake.functions.times import (
    MICROS_PER_SECOND,
    seconds_to_micros,
    seconds_between,
    add_seconds,
    time_grid,
)
from fleetwake.operators.chain import (
    build_segment_tree,
    find_first_matching,
    mark_accepted_rows,
)
from fleetwake.operators.groups import values
from fleetwake.plans.readings import (
    CONTACT_GAP_SECONDS,
    positions,
    with_previous_reading,
)
from fleetwake.sources.tables import read_lake_table

TICK_SECONDS = 10

_MICROSECOND = 1 / MICROS_PER_SECOND


def filter_outliers(lake: DataFrame) -> DataFrame:
    """Flag each position as ``is_kept`` if it is reachable from its anchor, the last accepted position.

    An outlier is never an anchor, so it cannot cause the next position to be rejected. Anchors expire
    after the contact gap, so a track can resume when a rover really has been relocated.
    """
    flagged = mark_accepted_rows(
        *positions(lake, "event_id"),
        seconds_to_micros(CONTACT_GAP_SECONDS) + 1,
        first_reachable,
    )
    return flagged.selectExpr(
        "rover_id", "event_time", "event_id", "is_accepted AS is_kept", "anchor_time"
    )


def first_reachable(rows: pa.Table, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each position, return the index of the first reachable row in ``[start, stop)``, or ``stop`` if none.

    This is almost always the next row. The search covers the three latitude bands within reach and prunes
    blocks of rows by bounding box, which avoids comparing an outlier with every row in its search window.
    """
    time, latitude, longitude = (
        values(rows, name) for name in ("event_time", "latitude", "longitude")
    )
    num_rows = len(time)
    band = np.floor(
        latitude
        * METERS_PER_DEGREE
        / (max_plausible_distance_meters(CONTACT_GAP_SECONDS) + 1)
    ).astype(np.int64)
    band_order = np.argsort(band, kind="stable")
    min_lat, min_lon = (
        build_segment_tree(column[band_order], np.minimum)
        for column in (latitude, longitude)
    )
    max_lat, max_lon, max_time = (
        build_segment_tree(column[band_order], np.maximum)
        for column in (latitude, longitude, time)
    )
    min_cos_lat = build_segment_tree(
        np.cos(np.radians(latitude[band_order])), np.minimum
    )

    def may_reach(
        anchors: np.ndarray, query_indices: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        anchor = anchors[query_indices]
        dy = (
            latitude[anchor].clip(min_lat[node], max_lat[node]) - latitude[anchor]
        ) * METERS_PER_DEGREE
        dx = (
            longitude[anchor].clip(min_lon[node], max_lon[node]) - longitude[anchor]
        ) * METERS_PER_DEGREE
        return np.hypot(dy, dx * min_cos_lat[node]) <= max_plausible_distance_meters(
            (max_time[node] - time[anchor]) / MICROS_PER_SECOND
        )

    first_match = stop.copy()
    sort_keys = band[band_order] * (num_rows + 1) + band_order
    for band_offset in (0, -1, 1):
        anchors = np.flatnonzero(start < first_match)
        lower, upper = np.searchsorted(
            sort_keys,
            (band[anchors] + band_offset) * (num_rows + 1)
            + [start[anchors], first_match[anchors]],
        )
        matches = find_first_matching(
            partial(may_reach, anchors), num_rows, lower, upper
        )
        first_match[anchors[matches < upper]] = band_order[matches[matches < upper]]
    return first_match


def resample(lake: DataFrame, tick_seconds: float = TICK_SECONDS) -> DataFrame:
    """Resample each track at a fixed interval, interpolating linearly between readings but never across an outage."""
    steps = with_previous_reading(
        positions(lake), "latitude", "longitude", within_seconds=CONTACT_GAP_SECONDS
    )
    grid_start = F.coalesce(
        add_seconds("previous.event_time", _MICROSECOND), "event_time"
    )
    tick_times = time_grid(
        grid_start, add_seconds("event_time", _MICROSECOND), tick_seconds
    )
    coordinate_exprs = (
        f"IF(is_interpolated, previous.{name} + ({name} - previous.{name}) * progress, {name}) AS {name}"
        for name in ("latitude", "longitude")
    )
    return (
        steps.withColumn("tick_time", F.explode(tick_times))
        .withColumn("is_interpolated", F.expr("tick_time < event_time"))
        .withColumn(
            "progress",
            seconds_between("previous.event_time", "tick_time")
            / F.col("elapsed_seconds"),
        )
        .selectExpr("rover_id", "tick_time", *coordinate_exprs, "is_interpolated")
    )


def track_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position, flagged by whether it is reachable from the last accepted position."""
    return filter_outliers(read_lake_table(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks onto a common 10-second grid for playback and comparison."""
    return resample(read_lake_table(spark, data_dir))
