"""Near-duplicate detection using an exact Jaccard self-join on sets of word shingles.

Links (pairs that meet the similarity threshold) are found by the metric-space join in ``metric_join``, using one
representative per distinct set. Unrelated texts are all at distance 1 from every pivot, so pivot partitioning
alone would only split off a few at a time. The join therefore starts from many small regions (candidate blocks),
built so that every link is guaranteed to fall within one.

Regions come from extended prefix filtering (Wang, Li and Feng, 2012). Given any fixed shingle order, a set's *probe*
is its prefix of length m + 1 + s, where m is the maximum number of its shingles that a match can be missing and s is
the number of extra shingles. Two linked sets share more probe shingles than the smaller of their s values. Each set
can therefore drop the s shingles that occur in the most probes, which removes boilerplate, and the pair still shares
at least one. All sets that retain a given shingle are assigned to the region of the lowest id among them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import (
    Ragged,
    mix64,
    concat_ranges,
    hash_shingles,
    split_words,
)
from fleetwake.llm.frames import unique_column_name, make_text_udf
from fleetwake.llm.metric_join import SETS_PER_TASK, join_regions
from fleetwake.operators.components import connected_components
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet, releasing_steps

_EXTRA_PROBE_SHINGLES = 32
_SHINGLES_PER_EXTRA_PROBE = 20
_LENGTH_BITS = 6


@releasing_steps
def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    task_sets: int = SETS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` (the lowest id in the connected component) and ``n_links`` per row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Two rows are linked if their Jaccard similarity is at least ``percent`` percent; shingles
    are compared by hash. Null texts and texts without words have no links. Rows with a null id have no links and
    a null component. Duplicate rows are linked like any other copies, and all texts with the same id share a
    component. Texts are never truncated. Empty input returns no rows, and other columns are ignored regardless
    of their names.

    With ``count_links=False``, ``n_links`` is omitted. The components are the same, but are cheaper to compute for
    large clusters of near-duplicates.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profile_fn = partial(
        _compute_profiles, shingle_words=shingle_words, percent=percent
    )
    profile_fn = make_text_udf(
        profile_fn, "n_shingles long, digest binary, spare int, probe array<long>"
    )
    profiles = checkpoint_to_parquet(
        texts.select("doc_id", profile_fn("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_profiles = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    agg_exprs = F.min("doc_id").alias("id"), F.count("*").alias("copies")
    distinct_sets = checkpoint_to_parquet(
        valid_profiles.groupBy("digest", "n_shingles").agg(*agg_exprs)
    )

    sets = _with_tokens(
        _with_regions(distinct_sets, _select_prefix_shingles(valid_profiles), percent),
        texts,
        shingle_words,
    )
    matches = checkpoint_to_parquet(join_regions(sets, percent, task_sets, count_links))
    roots = connected_components(
        matches.selectExpr("id AS a", "root AS b")
    ).withColumnRenamed("node", "id")
    link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = distinct_sets.join(link_counts, "digest", "left").join(
        roots, "id", "left"
    )
    classes = classes.selectExpr(
        "digest", "coalesce(root, id) AS root", "coalesce(links, copies) - 1 AS links"
    )
    result = profiles.selectExpr(
        "doc_id", "n_shingles", "IF(doc_id IS NULL, NULL, digest) AS digest"
    )
    result = result.join(
        broadcast_or_shuffle(checkpoint_to_parquet(classes)), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "zeroifnull(links) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the rows with the lowest id in each near-duplicate component, preserving all columns."""
    duplicate_col = unique_column_name(docs, "duplicate")
    classes = similarity_classes(docs, shingle_words, percent, count_links=False)
    duplicates = classes.where("doc_id != component_id").select(
        F.col("doc_id").alias(duplicate_col)
    )
    return docs.join(
        broadcast_or_shuffle(duplicates),
        F.col("doc_id") == F.col(duplicate_col),
        "left_anti",
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles, longest first because long shingles tend to be rare."""
    words = split_words(texts)
    shingles = hash_shingles(words.hashes, shingle_words)
    starts = concat_ranges(words.hashes.offsets[:-1], shingles.lengths)
    cum_lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    lengths = (
        cum_lengths[
            starts
            + np.repeat(
                np.minimum(words.hashes.lengths, shingle_words), shingles.lengths
            )
        ]
        - cum_lengths[starts]
    )
    length_rank = np.maximum(2**_LENGTH_BITS - 1 - lengths, 0).astype(np.uint64)
    tokens = Ragged(
        length_rank << (64 - _LENGTH_BITS) | mix64(shingles.values) >> _LENGTH_BITS,
        shingles.offsets,
    )
    for row in range(len(texts)):
        tokens.row(row).sort()
    is_first_occurrence = tokens.values != np.roll(tokens.values, 1)
    is_first_occurrence[tokens.offsets[:-1][tokens.lengths > 0]] = True
    return Ragged(tokens.values.view(np.int64), tokens.offsets).where(
        is_first_occurrence
    )


def _digest_sets(sets: Ragged) -> list[bytes]:
    return [xxhash.xxh3_128_digest(sets.row(row)) for row in range(len(sets.lengths))]


def _compute_profiles(texts: pa.Array, shingle_words: int, percent: int) -> dict:
    sets = _shingle_sets(texts, shingle_words)
    sizes = sets.lengths
    max_missing = sizes * (100 - percent) // 100
    n_extra = np.minimum(
        _EXTRA_PROBE_SHINGLES + sizes // _SHINGLES_PER_EXTRA_PROBE,
        sizes - max_missing - 1,
    )
    probe_lengths = max_missing + 1 + n_extra
    probes = Ragged.of_lengths(
        sets.values[concat_ranges(sets.offsets[:-1], probe_lengths)], probe_lengths
    )
    return {
        "n_shingles": sizes,
        "digest": _digest_sets(sets),
        "spare": n_extra,
        "probe": probes.to_lists(),
    }


def _select_prefix_shingles(profiles: DataFrame) -> DataFrame:
    """Return ``id`` and ``rarest``: the shingles shared with other probes, excluding the ``spare`` most frequent."""
    postings = profiles.select("doc_id", "spare", F.explode("probe").alias("token"))
    shared_tokens = checkpoint_to_parquet(
        postings.groupBy("token").count().where("count > 1")
    )
    tokens_by_frequency = F.expr(
        "sort_array(collect_set(struct(count, token))).token AS tokens"
    )
    doc_tokens = (
        postings.join(shared_tokens, "token")
        .groupBy("doc_id", "spare")
        .agg(tokens_by_frequency)
    )
    rarest_expr = "slice(tokens, 1, size(tokens) - spare) AS rarest"
    return doc_tokens.where("size(tokens) > spare").selectExpr(
        "doc_id AS id", rarest_expr
    )


def _with_regions(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the distinct sets that have candidate matches, with a ``regions`` column.

    Each region is identified by a set's id and is merged into that set's lowest region. Otherwise a cluster of
    near-duplicates would be joined once for every member that has the lowest id for some shingle.
    """
    postings = checkpoint_to_parquet(sets.join(prefixes, "id")).select(
        *sets.columns, F.explode("rarest").alias("token")
    )
    may_link = F.expr(
        f"count(*) > IF(100 * min(n_shingles) >= {percent} * max(n_shingles), 1, 2) AS may_link"
    )
    regions = (
        postings.groupBy("token")
        .agg(F.min("id").alias("region"), may_link)
        .where("may_link")
        .hint("rebalance")
    )
    member_cols = ["digest", "id", "copies"]
    assignments = checkpoint_to_parquet(
        postings.join(regions, "token").select(*member_cols, "region").distinct()
    )
    merged_regions = (
        assignments.groupBy("id")
        .agg(F.min("region"))
        .toDF("region", "united")
        .hint("rebalance")
    )
    return (
        assignments.join(merged_regions, "region")
        .groupBy(*member_cols)
        .agg(F.collect_set("united").alias("regions"))
    )


def _with_tokens(sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add a ``tokens`` column to the distinct sets by tokenizing each set's representative text."""

    def tokenize(batch: pa.Array) -> dict:
        shingles = _shingle_sets(batch, shingle_words)
        return {"digest": _digest_sets(shingles), "tokens": shingles.to_lists()}

    joined = texts.withColumnRenamed("doc_id", "id").join(
        broadcast_or_shuffle(checkpoint_to_parquet(sets)), "id"
    )
    joined = joined.withColumn(
        "read", make_text_udf(tokenize, "digest binary, tokens array<long>")("text")
    )
    return (
        joined.where("digest = read.digest")
        .select(*sets.columns, "read.tokens")
        .dropDuplicates(["digest"])
    )
