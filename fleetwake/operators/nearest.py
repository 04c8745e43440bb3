"""Exact nearest-neighbour search using a hierarchical grid index.

Most of a fleet is clustered within a few kilometres, so joining on cells as wide as the search radius
would approach a cross join. Instead, each cell stores its bounding box and one sample target.
At each level, a query prunes the cells whose box is farther away than the nearest target found so
far, which leaves only a few cells per level regardless of density.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import METERS_PER_DEGREE, meters_east, meters_north
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

LEAF_TARGETS = 64

# A cell has up to 4 x 4 children; at the deepest level, cells are a few micrometres wide.
_BITS_PER_LEVEL = 2
_MAX_DEPTH = 15
_MAX_SEARCH_CELLS = 8


def with_nearest(
    queries_df: DataFrame,
    targets_df: DataFrame,
    max_meters: float,
    leaf_size: int = LEAF_TARGETS,
) -> DataFrame:
    """Add the nearest target's ``target_id`` and ``distance_m``, or nulls if none is within ``max_meters``.

    Both DataFrames need ``lat`` and ``lon``, plus a unique ``seeker_id`` (queries) or ``target_id``
    (targets). Distance ties are broken by the smallest ``target_id``.
    """
    top_scale = 2.0 ** -math.ceil(math.log2(max(max_meters, 1) / METERS_PER_DEGREE))
    points_df = targets_df.groupBy("lat", "lon").agg(
        F.expr("min(target_id) AS target_id")
    )
    top_level_df, *lower_levels = _build_grid_index(
        points_df, top_scale, _depth(points_df, top_scale, leaf_size)
    )

    # Near the poles, a search spans too many grid columns to enumerate, so it joins to an entire grid row.
    top_level_df = top_level_df.selectExpr(
        "cell_y", "children", "stack(2, false, cell_x, true, 0L) AS (whole_row, cell_x)"
    )
    search_cells_df = _covering_top_cells(
        queries_df.select("seeker_id", "lat", "lon"), top_scale, max_meters
    )
    frontier_df = _candidate_child_cells(
        search_cells_df.join(
            broadcast_or_shuffle(top_level_df), ["cell_y", "cell_x", "whole_row"]
        )
    )
    for level_df in lower_levels:
        best_distance = F.min(F.least("distance_m", "bound")).over(
            Window.partitionBy("seeker_id")
        )
        pruned_df = frontier_df.withColumn("bound", best_distance).where(
            "box_m <= bound"
        )
        frontier_df = _candidate_child_cells(
            pruned_df.join(broadcast_or_shuffle(level_df), ["cell_y", "cell_x"])
        )

    nearest_df = frontier_df.groupBy("seeker_id").agg(
        F.expr("min(struct(distance_m, target_id)) AS _best")
    )
    return queries_df.join(nearest_df, "seeker_id", "left").select(
        *queries_df.columns, "_best.target_id", "_best.distance_m"
    )


def _depth(points_df: DataFrame, top_scale: float, leaf_size: int) -> int:
    """Return the first level at which no cell contains more than ``leaf_size`` points."""
    scale_sql = f"({top_scale}D * shiftleft(1L, {_BITS_PER_LEVEL} * level))"
    oversized_cells_df = (
        points_df.selectExpr(
            "lat", "lon", f"explode(sequence(0, {_MAX_DEPTH - 1})) AS level"
        )
        .groupBy(
            "level",
            F.expr(f"floor(lat * {scale_sql})"),
            F.expr(f"floor(lon * {scale_sql})"),
        )
        .count()
        .where(F.col("count") > leaf_size)
    )
    return oversized_cells_df.selectExpr("coalesce(max(level) + 1, 0)").first()[0]


def _build_grid_index(
    points_df: DataFrame, top_scale: float, depth: int
) -> list[DataFrame]:
    """Return each level's non-empty cells, top level first. ``children`` holds subcells, or points at the leaves."""
    scale = top_scale * 2 ** (_BITS_PER_LEVEL * (depth + 1))
    nodes_df = points_df.selectExpr(
        f"floor(lat * {scale}D) AS y",
        f"floor(lon * {scale}D) AS x",
        "struct(lat AS south, lat AS north, lon AS west, lon AS east) AS box",
        "struct(target_id, lat, lon) AS sample",
    )
    parent_keys = [
        F.shiftright(axis, _BITS_PER_LEVEL).alias(f"cell_{axis}") for axis in "yx"
    ]
    levels = []
    for _ in range(depth + 1):
        cells_df = checkpoint_to_parquet(
            nodes_df.groupBy(*parent_keys).agg(
                F.expr("collect_list(struct(y, x, box, sample)) AS children")
            )
        )
        levels.append(cells_df)
        nodes_df = cells_df.selectExpr(
            "cell_y AS y",
            "cell_x AS x",
            "struct(array_min(children.box.south) AS south, array_max(children.box.north) AS north,"
            " array_min(children.box.west) AS west, array_max(children.box.east) AS east) AS box",
            "array_min(children.sample) AS sample",
        )
    return levels[::-1]


def _covering_top_cells(
    queries_df: DataFrame, scale: float, max_meters: float
) -> DataFrame:
    """Return one row per query point and top-level cell that its search circle may intersect."""
    radius_degrees = 1.001 * max_meters / METERS_PER_DEGREE

    def cell_range_sql(centre: str, half_width: str) -> str:
        return f"sequence(floor(({centre} - {half_width}) * {scale}D), floor(({centre} + {half_width}) * {scale}D))"

    return (
        queries_df.selectExpr(
            "*",
            f"{radius_degrees}D / abs(cos(radians(lat))) AS lon_reach",
            f"{max_meters}D AS bound",
        )
        .selectExpr("*", f"lon_reach * {scale}D > {_MAX_SEARCH_CELLS} AS whole_row")
        .selectExpr(
            "*", f"explode({cell_range_sql('lat', f'{radius_degrees}D')}) AS cell_y"
        )
        .selectExpr(
            "*",
            f"explode(IF(whole_row, array(0L), {cell_range_sql('lon', 'lon_reach')})) AS cell_x",
        )
    )


def _candidate_child_cells(cells_df: DataFrame) -> DataFrame:
    """Return one row per query point and child cell that could contain a target within the distance bound."""
    return (
        cells_df.selectExpr("seeker_id", "lat", "lon", "bound", "inline(children)")
        .select(
            "seeker_id",
            "lat",
            "lon",
            "bound",
            F.expr("y AS cell_y"),
            F.expr("x AS cell_x"),
            "sample.target_id",
            _distance_meters_to("sample.lat", "sample.lon").alias("distance_m"),
            _distance_meters_to(
                "greatest(box.south, least(lat, box.north))",
                "greatest(box.west, least(lon, box.east))",
            ).alias("box_m"),
        )
        .where("box_m <= bound")
    )


def _distance_meters_to(latitude: str, longitude: str) -> Column:
    north = meters_north(F.expr(f"{latitude} - lat"))
    east = meters_east(F.expr(f"{longitude} - lon"), "lat")
    return F.sqrt(north * north + east * east)
