"""Connected components for general graphs and for adjacent grid cells."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.groups import extend_schema, map_sorted_groups, values
from fleetwake.workspace import checkpoint_to_parquet

TILE_CELLS = 512

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has columns ``a`` and ``b`` of the same sortable type. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until the graph is a star forest. The number of
    iterations is logarithmic, rather than linear, in the path length.
    """
    links_df = edges_df.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        links_df = checkpoint_to_parquet(links_df.distinct())
        if _is_star_forest(links_df):
            return links_df
        links_df = _small_star(_large_star(links_df))


def _symmetrize_edges(links_df: DataFrame) -> DataFrame:
    return links_df.selectExpr("stack(2, node, root, root, node) AS (hub, neighbour)")


def _is_star_forest(links_df: DataFrame) -> bool:
    degrees_df = (
        _symmetrize_edges(links_df)
        .groupBy("hub")
        .agg(F.expr("count(*) AS degree"), F.expr("min(neighbour) AS low"))
    )
    return degrees_df.where("degree > 1 AND low < hub").isEmpty()


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = links_df.groupBy(F.col("node").alias("root")).agg(
        F.expr("min(root) AS low")
    )
    # Spark splits a high-degree node's skewed partition only if both join sides come directly from a shuffle.
    return links_df.join(min_neighbour_df.hint("rebalance"), "root", "left").selectExpr(
        "node", "coalesce(low, root) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("node").agg(F.expr("min(root) AS low"))
    return links_df.join(min_neighbour_df, "node").selectExpr(
        "IF(root = low, node, root) AS node", "low AS root"
    )


def with_grid_zone(
    cells_df: DataFrame, layer_keys: Sequence[str], tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Add ``zone_y`` and ``zone_x``, the smallest cell in each cell's 8-connected component.

    ``cells_df`` is unique on ``layer_keys``, ``cell_y`` and ``cell_x``. Square tiles, whose area bounds their
    row count, are labelled independently. Only zones that touch across a tile boundary are merged as a graph.
    """
    tile_keys = [*layer_keys, "_tile_y", "_tile_x"]
    tiled_df = cells_df.selectExpr(
        "*",
        f"floor(cell_y / {tile_cells}) AS _tile_y",
        f"floor(cell_x / {tile_cells}) AS _tile_x",
    )
    labelled_df = map_sorted_groups(
        tiled_df,
        tile_keys,
        ["cell_y", "cell_x"],
        lambda rows, group: _label_tiles(rows, group, tile_cells),
        extend_schema(tiled_df, "zone_y int, zone_x int"),
    )
    local_zones_df = checkpoint_to_parquet(
        labelled_df.selectExpr(
            *cells_df.columns,
            f"struct({', '.join(layer_keys)}, zone_y, zone_x) AS node",
        )
    )

    border_offsets = f"(0, {tile_cells - 1})"
    border_df = local_zones_df.where(
        f"pmod(cell_y, {tile_cells}) IN {border_offsets} OR pmod(cell_x, {tile_cells}) IN {border_offsets}"
    )
    neighbours_sql = ", ".join(
        f"cell_y + {dy}, cell_x + {dx}" for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    neighbours_df = border_df.selectExpr(
        *layer_keys,
        "node AS a",
        f"stack({len(_FORWARD_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (cell_y, cell_x)",
    )
    edges_df = neighbours_df.join(
        border_df.selectExpr(*layer_keys, "cell_y", "cell_x", "node AS b"),
        [*layer_keys, "cell_y", "cell_x"],
    )
    return local_zones_df.join(
        connected_components(edges_df), "node", "left"
    ).selectExpr(
        *cells_df.columns,
        "coalesce(root, node).zone_y AS zone_y",
        "coalesce(root, node).zone_x AS zone_x",
    )


def _label_tiles(rows: pa.Table, tile_ids: np.ndarray, tile_cells: int) -> pa.Table:
    """Label each cell with the smallest cell in its connected component within the tile."""
    cell_y = values(rows, "cell_y")
    cell_x = values(rows, "cell_x")
    stride = tile_cells + 1
    cell_ids = (tile_ids * stride + cell_y % tile_cells) * stride + cell_x % tile_cells
    neighbour_ids = cell_ids[:, None] + [
        dy * stride + dx for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidates = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    has_neighbour = cell_ids[candidates] == neighbour_ids
    edges = np.stack([np.nonzero(has_neighbour)[0], candidates[has_neighbour]])

    labels = np.arange(len(cell_ids))
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return rows.append_column("zone_y", pa.array(cell_y[labels])).append_column(
        "zone_x", pa.array(cell_x[labels])
    )
