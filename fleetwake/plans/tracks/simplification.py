"""Simplify tracks for display using the Douglas-Peucker algorithm."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import clamp
from fleetwake.functions.geo import METERS_PER_DEGREE, METERS_PER_DEGREE_EAST_AT_BASE
from fleetwake.functions.times import seconds_to_micros
from fleetwake.operators.groups import group_bounds, map_sorted_groups, values
from fleetwake.operators.ordered import with_session_start
from fleetwake.operators.timeline import rows_per_slice
from fleetwake.plans.readings import CONTACT_GAP_SECONDS, positions
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet

TOLERANCE_METERS = 5.0

_OUTPUT_COLUMNS = ["rover_id", "event_time", "trip_start", "latitude", "longitude"]
# A leg is a whole trip or the part between two retained readings, identified by its start time.
_LEG_KEYS = ["rover_id", "leg"]


def simplify_tracks(
    lake: DataFrame, tolerance_meters: float = TOLERANCE_METERS
) -> DataFrame:
    """Return the readings needed to draw each trip (a period of continuous contact) within the tolerance.

    Each leg is split at the reading farthest from its chord, with ties going to the one nearest its time midpoint.
    Legs too large for one task are split with DataFrame operations, and the remaining splits run in NumPy within
    each task. Both use the same arithmetic, so the result does not depend on partitioning.
    """
    rows, timeline = positions(lake)
    trips = with_session_start(
        rows, timeline, seconds_to_micros(CONTACT_GAP_SECONDS), "trip_start"
    )
    trips = trips.withColumn("leg", F.unix_micros("trip_start"))

    def simplify_groups(legs: DataFrame, keys: list[str]) -> DataFrame:
        simplify_fn = partial(_simplify_legs, tolerance=tolerance_meters)
        return map_sorted_groups(
            legs, keys, timeline.order, simplify_fn, legs.schema
        ).select(_OUTPUT_COLUMNS)

    if not timeline.cuts:
        return simplify_groups(trips, timeline.slice_keys)
    hot_key_trips = trips.where(timeline.is_cut()).select(*_OUTPUT_COLUMNS, "leg")
    short_legs = reduce(
        DataFrame.unionByName, _split_into_legs(hot_key_trips, tolerance_meters)
    )
    simplified_unsliced = simplify_groups(
        trips.where(~timeline.is_cut()), timeline.slice_keys
    )
    return simplified_unsliced.unionByName(
        simplify_groups(short_legs, _LEG_KEYS).distinct()
    )


def _split_into_legs(trips: DataFrame, tolerance: float) -> Iterator[DataFrame]:
    """Split trips iteratively, yielding the legs that fit in one task on each pass. Adjacent legs share an endpoint."""
    rows = checkpoint_to_parquet(trips)
    max_rows = max(rows_per_slice(rows.sparkSession, rows.count()), 2)
    time = F.unix_micros("event_time")
    x, y = _project_to_plane(F.col("latitude"), F.col("longitude"))
    point = F.struct(time.alias("time"), x.alias("x"), y.alias("y"))
    first, last = F.col("first"), F.col("last")
    distance_sq = _squared_distance_to_segment(
        x - first.x, y - first.y, last.x - first.x, last.y - first.y, clamp
    )
    split_sort_key = F.struct(
        -distance_sq, F.abs(2 * time - first.time - last.time), time.alias("time")
    )
    while True:
        # The slice size bounds the number of oversized legs, and therefore the size of both broadcasts.
        legs = rows.groupBy(*_LEG_KEYS).agg(
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            F.count("*").alias("n"),
        )
        oversized_legs = checkpoint_to_parquet(legs.where(F.col("n") > max_rows))
        if oversized_legs.isEmpty():
            yield rows
            return
        joined = rows.join(F.broadcast(oversized_legs), _LEG_KEYS, "left")
        yield joined.where("n IS NULL").select(rows.columns)
        splits = (
            joined.where(distance_sq > tolerance**2)
            .groupBy(*_LEG_KEYS)
            .agg(F.min(split_sort_key).time.alias("split"))
        )
        split_time, leg = F.col("split"), F.col("leg")
        in_original_leg = F.coalesce(
            time <= split_time, (time == first.time) | (time == last.time)
        )
        new_legs = F.array_compact(
            F.array(
                F.when(in_original_leg, leg), F.when(time >= split_time, split_time)
            )
        )
        remaining = joined.where("n IS NOT NULL").join(
            F.broadcast(splits), _LEG_KEYS, "left"
        )
        rows = checkpoint_to_parquet(
            remaining.select(*_OUTPUT_COLUMNS, F.explode(new_legs).alias("leg"))
        )


def _simplify_legs(rows: pa.Table, group: np.ndarray, tolerance: float) -> pa.Table:
    """Run vectorized Douglas-Peucker on every leg. Each pass splits all segments that still exceed the tolerance."""
    leg = np.cumsum(
        np.append(0, (np.diff(group) != 0) | (np.diff(values(rows, "leg")) != 0))
    )
    time, (x, y) = values(rows, "event_time"), _project_to_plane(
        values(rows, "latitude"), values(rows, "longitude")
    )
    leg_start, leg_end = group_bounds(leg)
    keep_mask = np.zeros(len(time), dtype=bool)
    keep_mask[leg_start] = keep_mask[leg_end - 1] = True

    pending = np.flatnonzero(~keep_mask)
    left = leg_start[leg[pending]]
    right = leg_end[leg[pending]] - 1
    while pending.size:
        point_vector = (x[pending] - x[left], y[pending] - y[left])
        segment_vector = (x[right] - x[left], y[right] - y[left])
        distance_sq = _squared_distance_to_segment(
            *point_vector, *segment_vector, np.clip
        )
        segment_start, segment_end = group_bounds(left)
        max_distance_sq = np.repeat(
            np.maximum.reduceat(distance_sq, segment_start), segment_end - segment_start
        )
        farthest = np.flatnonzero(distance_sq == max_distance_sq)
        midpoint_offset = np.abs(
            2 * time[pending[farthest]] - time[left[farthest]] - time[right[farthest]]
        )
        farthest = farthest[np.lexsort((midpoint_offset, left[farthest]))]
        split_idx = np.repeat(
            pending[farthest[group_bounds(left[farthest])[0]]],
            segment_end - segment_start,
        )
        exceeds_tolerance = max_distance_sq > tolerance**2
        keep_mask[split_idx[exceeds_tolerance]] = True
        left = np.where(pending > split_idx, split_idx, left)
        right = np.where(pending < split_idx, split_idx, right)
        still_pending = exceeds_tolerance & (pending != split_idx)
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return rows.filter(keep_mask)


def _project_to_plane(latitude, longitude):
    """Project coordinates to metres east and north. Accepts Spark columns or NumPy arrays."""
    return longitude * METERS_PER_DEGREE_EAST_AT_BASE, latitude * METERS_PER_DEGREE


def _squared_distance_to_segment(x, y, end_x, end_y, clip: Callable):
    """Return a point's squared distance to the segment from the origin to ``(end_x, end_y)``. Accepts columns or arrays."""
    fraction = clip(
        (x * end_x + y * end_y) / (end_x * end_x + end_y * end_y + 1e-30), 0.0, 1.0
    )
    dx = x - fraction * end_x
    dy = y - fraction * end_y
    return dx * dx + dy * dy


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify all tracks for the map, staying within five metres of the recorded path."""
    return simplify_tracks(read_lake_table(spark, data_dir))
