"""Tests for learning and pruning decision lists and applying them in the JVM. The corrupted texts are synthetic."""

import random

import numpy as np
import pandas as pd

from fleetwake.llm.decision_list import DecisionList
from fleetwake.llm.quality import apply_rules, learn_rules, text_statistics
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_processed_independently,
    index_by_id,
    documents,
    generate_text,
)


def test_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(2)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = DecisionList.learn(
        {name: column.to_numpy()[:4000] for name, column in features.items()},
        noisy_labels[:4000],
        0.8,
    )
    predictions = (
        spark.createDataFrame(features[4000:])
        .select(model.first_match().isNotNull())
        .toPandas()
        .iloc[:, 0]
    )
    assert (predictions == true_labels[4000:]).mean() > 0.98
    assert sum(map(len, model.rules)) <= 10


def test_learned_rules_generalize_to_unlabeled_documents(spark):
    rng = random.Random(12)
    transforms = [str] * 5 + [str.upper, lambda text: text.replace(" ", " | ")]
    doc_transforms = rng.choices(transforms, k=400)
    stats_df = text_statistics(
        documents(
            spark,
            [transform(generate_text(rng, 60)) for transform in doc_transforms]
            + EDGE_CASE_TEXTS,
        )
    )
    label_rows = [
        (doc_id, int(transform is str))
        for doc_id, transform in enumerate(doc_transforms[:200])
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (300, None), (None, 0)],
        "doc_id long, quality int",
    )
    classified_df = apply_rules(stats_df, learn_rules(stats_df, labels_df))
    actual = index_by_id(classified_df)
    assert [actual[doc_id].kept for doc_id in sorted(actual)] == [
        transform is str for transform in doc_transforms
    ] + [False] * 9
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "Exchange" not in get_physical_plan(classified_df)
    assert learn_rules(stats_df, labels_df.limit(0)).rules == ()


def test_words_in_repeated_ngrams_are_counted_once(spark):
    ngram = "a b c d e f g h"
    texts = [
        ngram,
        "x " * 8,
        "x " * 9,
        f"{ngram} y z\n\n{ngram} y\n \n \n{ngram} y",
        "w " * 200_000,
    ]
    counts_df = (
        text_statistics(documents(spark, texts))
        .orderBy("doc_id")
        .select("n_repeat_words", "n_dup_lines")
    )
    assert collect_rows(counts_df) == [(0, 0), (0, 0), (9, 0), (27, 1), (200_000, 0)]
    assert_rows_processed_independently(
        text_statistics, documents(spark, texts[:-1] + EDGE_CASE_TEXTS)
    )
