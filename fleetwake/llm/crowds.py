"""Resolve links within a dense cluster of near-duplicates without pairwise comparison.

A cluster's *center* is the set of tokens present in most of its members, which approximates their source text.
By the triangle inequality, two members are linked if their Jaccard distances from the center sum to at most the
radius. Members fully resolved by this bound form the *core*; only pairs involving one of the rest, the *fringe*,
still need comparing. The result does not depend on the center; a good one only makes the fringe smaller.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

_CENTER_SAMPLE_SIZE = 32
_EPSILON = 1e-9


def with_cores(members_df: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Add ``is_core``, the region's ``fringe_load``, and each token set's ``root`` and ``links`` within the core.

    With ``count_links``, every pair of core sets must be linked. Otherwise each only needs a link to the set
    closest to the center.
    """
    radius = 1 - percent / 100 - _EPSILON
    distances_df = _with_center_distance(members_df)
    if count_links:
        # Pairs that shared an earlier region must not be counted twice, so a core allows only one such region.
        is_core = f"2 * distance <= {radius}D AND (size(earlier) = 0 OR array_contains(earlier, met_in))"
    else:
        distances_df = _with_region_aggregates(
            distances_df, "min(distance) AS innermost"
        )
        is_core = f"distance + innermost <= {radius}D"
    core_stats_df = _with_region_aggregates(
        distances_df.selectExpr("*", f"({is_core}) IS TRUE AS is_core"),
        "sum(IF(is_core, 0, weight)) AS fringe_load",
        "min(id) FILTER (WHERE is_core) AS root",
        "sum(IF(is_core, copies, 0)) AS core_copies",
        "sum(IF(is_core AND size(earlier) = 0, copies, 0)) AS new_copies",
    )
    return core_stats_df.selectExpr(
        "*", "IF(asks, IF(size(earlier) = 0, core_copies, new_copies), 0) AS links"
    )


def _with_center_distance(members_df: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` to the center (null if none) and ``met_in``, the most common earlier region."""
    sample_df = members_df.where(
        f"pmod(xxhash64(region, digest), greatest(sets DIV {_CENTER_SAMPLE_SIZE}, 1)) = 0"
    )
    token_counts_df = (
        sample_df.select("region", F.explode("tokens").alias("token"))
        .groupBy("region", "token")
        .count()
    )
    earlier_region_mode = F.mode(F.array_min("earlier"), deterministic=True).alias(
        "met_in"
    )
    sample_stats_df = sample_df.groupBy("region").agg(
        F.count("*").alias("voters"), earlier_region_mode
    )
    majority_tokens_df = token_counts_df.join(sample_stats_df, "region").where(
        "2 * count > voters"
    )
    centers_df = checkpoint_to_parquet(
        majority_tokens_df.groupBy("region", "met_in").agg(
            F.collect_list("token").alias("centre")
        )
    )
    intersection_size = F.array_size(F.array_intersect("tokens", "centre"))
    distance = 1 - intersection_size / (
        F.array_size("tokens") + F.array_size("centre") - intersection_size
    )
    return (
        members_df.join(broadcast_or_shuffle(centers_df), "region", "left")
        .withColumn("distance", distance)
        .drop("centre")
    )


def _with_region_aggregates(members_df: DataFrame, *agg_exprs: str) -> DataFrame:
    return members_df.join(
        broadcast_or_shuffle(
            checkpoint_to_parquet(
                members_df.groupBy("region").agg(*map(F.expr, agg_exprs))
            )
        ),
        "region",
    )
