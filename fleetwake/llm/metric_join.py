"""Exact set similarity self-join, implemented as a range join on Jaccard distance.

Based on Quickjoin (Jacox and Samet, 2008). Pivots partition a region into Voronoi regions, plus an outer region
for sets far from every pivot. A set is a query (``asks``) only in its home region, and a candidate (``answers``)
in every region whose window contains it. By the triangle inequality, each window is wide enough to contain all
neighbours of the region's queries, so each link is counted exactly once from each endpoint.

Regions are partitioned recursively: by Spark while they are too large for one task, then within the task. A region
that pivots cannot shrink is a dense cluster of near duplicates. Links within its core are inferred from the triangle
inequality (see ``crowds``), and the remaining comparisons are tiled across tasks. The full list of links is never
materialized. Each task returns a link count per set and a spanning forest.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged
from fleetwake.llm.crowds import with_cores
from fleetwake.operators.groups import (
    extend_schema,
    group_bounds,
    map_sorted_groups,
    values,
)
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

SETS_PER_TASK = 1000

# Fixed cost added to each set's token count, so a task's load bounds both its memory use and its number of pairs.
_SET_WEIGHT = 2000
_NUM_PIVOTS = 32
_LEAF_PAIRS = 256
_MAX_SPLIT_RATIO = 0.8
_TOKENS_PER_PRODUCT = 1024
_EPSILON = 1e-9
_MEMBER_COLUMNS = ["digest", "id", "copies", "tokens", "earlier"]


def join_regions(
    sets: DataFrame,
    percent: int,
    task_sets: int = SETS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Join sets that share a region and have a Jaccard similarity of at least ``percent / 100``.

    ``sets`` has a unique ``digest``, an ``id``, a ``copies`` count, a non-empty array of distinct ``tokens`` and the
    IDs of its initial ``regions``. A pair that shares several regions is counted only in the first.
    Returns one or more rows per set. Their ``links`` sum to the total copies of the set and its neighbours, and
    the edges from ``id`` to ``root`` have the same connected components as the similarity graph. If
    ``count_links`` is false, only the edges are meaningful.
    """
    capacity = task_sets * _SET_WEIGHT
    exploded = sets.withColumn("region", F.explode("regions"))
    exploded = exploded.withColumn(
        "earlier", F.expr("filter(regions, other -> other < region)")
    )
    members = exploded.selectExpr(
        "xxhash64(region) AS region",
        *_MEMBER_COLUMNS,
        "true AS asks",
        "double('inf') AS parent_load",
    )
    leaves, cores = [], []
    while True:
        members = checkpoint_to_parquet(
            members.withColumn("weight", F.size("tokens") + _SET_WEIGHT)
        )
        loads = members.groupBy("region").agg(
            F.sum("weight").alias("load"), F.count("*").alias("sets")
        )
        oversized_regions = checkpoint_to_parquet(loads.where(F.col("load") > capacity))
        if oversized_regions.isEmpty():
            leaves.append(_as_single_tile(members))
            break
        with_load = members.join(
            broadcast_or_shuffle(oversized_regions), "region", "left"
        )
        has_shrunk = F.col("load") <= _MAX_SPLIT_RATIO * F.col("parent_load")
        leaves.append(_as_single_tile(with_load.where("load IS NULL")))
        if not (dense_regions := with_load.where(~has_shrunk)).isEmpty():
            dense_regions = with_cores(dense_regions, percent, count_links)
            cores.append(
                dense_regions.where("is_core").select("digest", "id", "root", "links")
            )
            leaves.append(_build_tiles(dense_regions, capacity))
        members = _split_regions(with_load.where(has_shrunk), percent, capacity)
    schema = "digest binary, id long, root long, links long"
    join_fn = partial(_join_leaves, percent=percent)
    leaf_results = map_sorted_groups(
        reduce(DataFrame.unionByName, leaves), ["region"], ["digest"], join_fn, schema
    )
    return reduce(DataFrame.unionByName, cores, leaf_results)


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes between ``left`` and ``right`` by multiplying incidence matrices."""
    left_codes, vocabulary = pd.factorize(left.values)
    right_codes = pd.Index(vocabulary).get_indexer(right.values)
    overlaps = np.zeros((len(left.offsets) - 1, len(right.offsets) - 1))
    block_pairs = zip(
        _iter_incidence_blocks(left, left_codes, len(vocabulary)),
        _iter_incidence_blocks(right, right_codes, len(vocabulary)),
    )
    for (rows, left_incidence), (columns, right_incidence) in block_pairs:
        overlaps[np.ix_(rows, columns)] += left_incidence @ right_incidence.T
    return overlaps


def voronoi_partition(
    sets: Ragged, pivots: Ragged, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a window membership matrix. The last region is the outer region.

    If x is assigned to pivot p and y is within radius r of x, then d(y, p) <= d(x, p) + r <= d(y, q) + 2r
    for every pivot q.
    """
    join_radius = 1 - percent / 100 + _EPSILON
    region_radius = _region_radius(percent)
    distances = np.column_stack(
        [_jaccard_distances(pivots, sets).T, np.full(len(sets.lengths), np.inf)]
    )
    min_distances = distances.min(axis=1)
    windows = (
        distances
        <= np.minimum(min_distances + 2 * join_radius, region_radius + join_radius)[
            :, None
        ]
    )
    windows[:, -1] = min_distances > region_radius - join_radius
    return (
        np.where(
            min_distances <= region_radius,
            distances.argmin(axis=1),
            len(pivots.lengths),
        ),
        windows,
    )


def _region_radius(percent: int) -> float:
    """Return the radius of a pivot's region, chosen so its window excludes sets disjoint from the pivot."""
    return 0.6 * percent / 100


def _jaccard_distances(left: Ragged, right: Ragged) -> np.ndarray:
    overlaps = intersection_sizes(left, right)
    return 1 - overlaps / (left.lengths[:, None] + right.lengths - overlaps)


def _iter_incidence_blocks(
    sets: Ragged, codes: np.ndarray, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of token codes, yield the indices of the sets containing any of them and their incidence matrix."""
    order = np.argsort(codes)
    codes = codes[order]
    set_indices = sets.row_numbers()[order]
    for block_start in range(0, vocab_size, _TOKENS_PER_PRODUCT):
        block = slice(
            *np.searchsorted(codes, [block_start, block_start + _TOKENS_PER_PRODUCT])
        )
        local_rows, rows = pd.factorize(set_indices[block])
        incidence = np.zeros(
            (len(rows), min(_TOKENS_PER_PRODUCT, vocab_size - block_start)), np.float32
        )
        incidence[local_rows, codes[block] - block_start] = 1
        yield rows, incidence


def _select_pivots(candidates: Ragged, percent: int) -> Ragged:
    """Greedily select pivots more than a region radius apart, since nearby pivots would cover the same sets."""
    distances = _jaccard_distances(candidates, candidates)
    selected = []
    for candidate, row in enumerate(distances):
        if (row[selected] > _region_radius(percent)).all():
            selected.append(candidate)
    return candidates.take(np.array(selected, dtype=np.int64))


def _as_single_tile(members: DataFrame) -> DataFrame:
    return members.selectExpr("region", *_MEMBER_COLUMNS, "asks", "true AS answers")


def _assign_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition each region into enough ``blocks`` to keep the average load per ``block`` within ``capacity``."""
    with_block_counts = members.selectExpr("*", f"ceil(load / {capacity}) AS blocks")
    return with_block_counts.selectExpr("*", "pmod(xxhash64(digest), blocks) AS block")


def _build_tiles(dense_regions: DataFrame, capacity: int) -> DataFrame:
    """Build tiles (i, j) with queries from block i and candidates from block j, skipping pairs of core blocks."""
    with_block_counts = dense_regions.where("fringe_load > 0").selectExpr(
        "*",
        f"ceil(2 * fringe_load / {capacity}) AS fringe_blocks",
        f"ceil(2 * (load - fringe_load) / {capacity}) AS core_blocks",
    )
    block_pairs = with_block_counts.selectExpr(
        "*",
        "IF(is_core, fringe_blocks, 0) + pmod(xxhash64(digest), IF(is_core, core_blocks, fringe_blocks)) AS block",
        "explode(sequence(0, fringe_blocks + IF(is_core, 0, core_blocks) - 1)) AS other",
    )
    roles_expr = """stack(2,
        xxhash64(region, other, block), asks AND other = block, true,
        xxhash64(region, block, other), asks AND other != block, false) AS (region, asks, answers)"""
    return block_pairs.selectExpr(*_MEMBER_COLUMNS, roles_expr).where("asks OR answers")


def _split_regions(members: DataFrame, percent: int, capacity: int) -> DataFrame:
    """Assign members to child regions, replicating the same sample of candidate pivots to every block of a region."""
    is_sampled = f"asks AND pmod(xxhash64(region, digest), greatest(sets DIV {_NUM_PIVOTS}, blocks)) = 0"
    with_pivots = _assign_blocks(members, capacity).selectExpr(
        "*",
        f"explode(IF({is_sampled}, sequence(-1, blocks - 1), array(-1))) AS guest_of",
    )
    with_pivots = with_pivots.selectExpr(
        "region",
        "IF(guest_of < 0, block, guest_of) AS block",
        "guest_of >= 0 AS is_pivot",
        *_MEMBER_COLUMNS,
        "asks",
        "load",
    )
    schema = extend_schema(with_pivots, "child long, is_own boolean")
    assigned = map_sorted_groups(
        with_pivots,
        ["region", "block"],
        ["digest"],
        partial(_assign_child_regions, percent=percent),
        schema,
    )
    return assigned.selectExpr(
        "xxhash64(region, child) AS region",
        *_MEMBER_COLUMNS,
        "asks AND is_own AS asks",
        "double(load) AS parent_load",
    )


def _assign_child_regions(rows: pa.Table, group: np.ndarray, percent: int) -> pa.Table:
    sets = Ragged.of_lists(rows["tokens"])
    is_pivot = values(rows, "is_pivot")
    assignments = []
    for block in map(np.arange, *group_bounds(group)):
        members = block[~is_pivot[block]]
        home_regions, windows = voronoi_partition(
            sets.take(members),
            _select_pivots(sets.take(block[is_pivot[block]]), percent),
            percent,
        )
        member, child = np.nonzero(windows)
        assignments.append((members[member], child, home_regions[member] == child))
    row_indices, child, is_own = map(np.concatenate, zip(*assignments))
    return (
        rows.take(row_indices)
        .append_column("child", pa.array(child))
        .append_column("is_own", pa.array(is_own))
    )


def _join_leaves(rows: pa.Table, group: np.ndarray, percent: int) -> pa.Table:
    sets = Ragged.of_lists(rows["tokens"])
    earlier = Ragged.of_lists(rows["earlier"])
    ids, copies, is_query, is_candidate = (
        values(rows, name) for name in ("id", "copies", "asks", "answers")
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for region in map(np.arange, *group_bounds(group)):
        if pairs := list(
            _iter_similar_pairs(
                sets, region[is_query[region]], region[is_candidate[region]], percent
            )
        ):
            pairs = np.concatenate(pairs, axis=1) - region[0]
            earlier_regions = earlier.take(region)
            pairs = pairs[
                :, intersection_sizes(earlier_regions, earlier_regions)[*pairs] == 0
            ]
            np.add.at(link_counts, region[pairs[0]], copies[region[pairs[1]]])
            roots[region] = _min_component_ids(ids[region], pairs)
    return pa.table(
        {"digest": rows["digest"], "id": ids, "root": roots, "links": link_counts}
    )


def _iter_similar_pairs(
    sets: Ragged, queries: np.ndarray, candidates: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield the query-candidate pairs that meet the similarity threshold, as (2, n) arrays of set indices."""
    num_pairs = len(queries) * len(candidates)
    if num_pairs > _LEAF_PAIRS:
        pivots = _select_pivots(sets.take(queries[:_NUM_PIVOTS]), percent)
        members = np.union1d(queries, candidates)
        home_regions, windows = voronoi_partition(sets.take(members), pivots, percent)
        home_regions, windows = (
            home_regions[np.searchsorted(members, queries)],
            windows[np.searchsorted(members, candidates)],
        )
        regions = [
            (queries[home_regions == region], candidates[windows[:, region]])
            for region in np.unique(home_regions)
        ]
        if (
            sum(
                len(query_indices) * len(candidate_indices)
                for query_indices, candidate_indices in regions
            )
            <= _MAX_SPLIT_RATIO * num_pairs
        ):
            for region in regions:
                yield from _iter_similar_pairs(sets, *region, percent)
            return
    if num_pairs:
        left = sets.take(queries)
        right = sets.take(candidates)
        overlaps = intersection_sizes(left, right)
        query_indices, candidate_indices = np.nonzero(
            100 * overlaps
            >= percent * (left.lengths[:, None] + right.lengths - overlaps)
        )
        yield np.stack([queries[query_indices], candidates[candidate_indices]])


def _min_component_ids(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each set's connected component, given ``edges`` between set indices."""
    labels = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        edges = labels[edges]
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
