"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from fleetwake.llm.jaccard_join import drop_near_duplicates, similarity_classes
from fleetwake.llm.metric_join import join_regions
from fleetwake.operators.components import connected_components
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words

SETS_SCHEMA = (
    "regions array<long>, digest binary, id long, copies long, tokens array<long>"
)


def _shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def _find_neighbours(sets, percent):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    return [
        [index for index, right in enumerate(sets) if is_similar(left, right)]
        for left in sets
    ]


def _find_component_roots(neighbours):
    roots = list(range(len(neighbours)))
    while roots != (
        new_roots := [
            min(roots[other] for other in [node, *adjacent])
            for node, adjacent in enumerate(neighbours)
        ]
    ):
        roots = new_roots
    return roots


def _generate_near_duplicate_clusters(rng, generate_tokens):
    """Generate token lists by small random edits, producing chains, a dense cluster, exact duplicates and singletons."""
    boilerplate = generate_tokens(30)
    token_lists = [
        generate_tokens(size) + boilerplate * rng.randrange(2)
        for size in (1, 2, 4, 11, 12, 20, 40, 90, 300, 700) * 3
    ]
    for _ in range(220):
        variant = list(
            rng.choice([token_lists[7], token_lists[-1], rng.choice(token_lists)])
        )
        for _ in range(rng.randrange(len(variant) // 30 + 2)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randrange(2)] = generate_tokens(
                rng.randint(1, 2)
            )
        token_lists.append(variant)
    return rng.sample(token_lists, len(token_lists))


@pytest.mark.parametrize(
    "shingle_words, percent, task_sets", [(3, 90, 1000), (5, 80, 30)]
)
def test_similarity_classes_and_link_counts_match_brute_force(
    spark, shingle_words, percent, task_sets
):
    rng = random.Random(percent)
    texts = [
        " ".join(tokens)
        for tokens in _generate_near_duplicate_clusters(
            rng, lambda count: words(rng, count)
        )
    ]
    texts += [texts[0].upper().replace(" ", "\n "), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets = [_shingles(text, shingle_words) for text in texts]
    neighbours = _find_neighbours(sets, percent)
    roots = _find_component_roots(neighbours)
    expected = [
        (doc_id, len(sets[doc_id]), roots[doc_id], max(len(adjacent) - 1, 0))
        for doc_id, adjacent in enumerate(neighbours)
    ]
    assert_same_rows(
        collect_rows(
            similarity_classes(
                documents(spark, texts), shingle_words, percent, task_sets
            )
        ),
        expected,
    )


def test_metric_join_finds_all_links_in_one_large_region(spark):
    rng = random.Random(8)
    sets = list(
        map(
            set,
            _generate_near_duplicate_clusters(
                rng, lambda count: [rng.randrange(5000) for _ in range(count)]
            ),
        )
    )
    rows = [
        ([0], str(set_id).encode(), set_id, 1, list(tokens))
        for set_id, tokens in enumerate(sets)
    ]
    link_counts = (
        join_regions(spark.createDataFrame(rows, SETS_SCHEMA), 80, task_sets=40)
        .groupBy("id")
        .agg(F.sum("links"))
    )
    assert_same_rows(
        collect_rows(link_counts), list(enumerate(map(len, _find_neighbours(sets, 80))))
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_join_is_exact_for_dense_cluster_with_outliers_in_overlapping_regions(
    spark, count_links
):
    rng = random.Random(9)
    edit_counts = rng.choices([1, 2, 5, 6, 9, 12, 20], k=240)
    sets = [
        {*rng.sample(range(100), 100 - count), *rng.sample(range(100, 125), count)}
        for count in edit_counts
    ]
    regions = [rng.choice([[0], [0, 1], [0, 1, 2], [1, 2], [2]]) for _ in sets]
    copies = rng.choices([1, 1, 3], k=len(sets))
    rows = [
        (
            regions[set_id],
            str(set_id).encode(),
            set_id,
            copies[set_id],
            list(sets[set_id]),
        )
        for set_id in range(len(sets))
    ]
    neighbours = [
        [other for other in adjacent if set(regions[set_id]) & set(regions[other])]
        for set_id, adjacent in enumerate(_find_neighbours(sets, 80))
    ]
    result_df = join_regions(
        spark.createDataFrame(rows, SETS_SCHEMA),
        80,
        task_sets=40,
        count_links=count_links,
    )
    expected_components = [
        (set_id, root)
        for set_id, root in enumerate(_find_component_roots(neighbours))
        if set_id != root
    ]
    assert_same_rows(
        collect_rows(
            connected_components(result_df.selectExpr("id AS a", "root AS b"))
        ),
        expected_components,
    )
    if count_links:
        expected_counts = [
            (set_id, sum(copies[other] for other in adjacent))
            for set_id, adjacent in enumerate(neighbours)
        ]
        assert_same_rows(
            collect_rows(result_df.groupBy("id").agg(F.sum("links"))), expected_counts
        )


def test_dense_cluster_is_joined_without_tiling(spark):
    size = 5000
    tokens_expr = "array_append(sequence(1L, 40L), -id) AS tokens"
    sets_df = spark.range(size).selectExpr(
        "id", "unhex(hex(id)) AS digest", tokens_expr
    )
    cluster_df = sets_df.selectExpr("*", "array(0L) AS regions", "1L AS copies")
    # With tiling, each set would be returned once per tile containing it.
    assert collect_rows(
        join_regions(cluster_df, 80, task_sets=500).groupBy("root", "links").count()
    ) == [(0, size, size)]


def test_deduplication_keeps_min_id_per_class_and_preserves_columns(spark):
    docs = documents(
        spark,
        ["a b", "A  b", "a b", "a b", "c", None, None],
        ids=[3, 3, 4, None, 5, 6, 7],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(3,), (3,), (None,), (5,), (6,), (7,)],
    )
