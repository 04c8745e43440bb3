"""Test PPM, the unigram model and the Kneser-Ney language identifier against textbook definitions and held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm import kneser_ney
from fleetwake.llm.arrays import Ragged
from fleetwake.llm.language_id import LanguageIdentifier
from fleetwake.llm.ppm import PpmModel
from fleetwake.llm.unigram import UnigramModel
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_rows_processed_independently,
    index_by_id,
    documents,
    generate_text,
)


def _contexts(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def _ppm_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if counts := trie.get(context[start:]):
            denominator = sum(
                count
                for seen_symbol, count in counts.items()
                if seen_symbol not in excluded
            ) + len(counts)
            if symbol in counts:
                return probability * counts[symbol] / denominator
            probability *= len(counts) / denominator
            excluded |= counts.keys()
    return probability / (256 - len(excluded))


@pytest.mark.parametrize("order, broadcast_keys", [(0, 1000), (5, 50)])
def test_ppm_matches_reference_trie_with_escapes_and_exclusion(
    spark, tmp_path, order, broadcast_keys
):
    rng = random.Random(5)
    train_texts = [generate_text(rng, 40) for _ in range(30)] * 2 + [None]
    texts = [
        *train_texts[:2],
        generate_text(rng, 50),
        generate_text(rng, 50, "south"),
        *EDGE_CASE_TEXTS,
    ]
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in _contexts(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    assert sum(
        _ppm_probability(trie, b"ther "[:order], symbol) for symbol in range(256)
    ) == pytest.approx(1)

    PpmModel.fit(documents(spark, train_texts), order).save(str(tmp_path / "model"))
    ids = [None, 1, 1, *range(3, len(texts))]
    scores = PpmModel.load(spark, str(tmp_path / "model")).score(
        documents(spark, texts, ids=ids), broadcast_keys
    )
    expected = [
        sum(
            math.log10(_ppm_probability(trie, *pair)) for pair in _contexts(text, order)
        )
        for text in texts
    ]
    assert_same_rows(
        collect_rows(scores.select("doc_id", "score")), list(zip(ids, expected))
    )


def test_unigram_scores_include_words_beyond_broadcast_limit(spark):
    model = UnigramModel.fit(documents(spark, ["a A a b", "É"]))
    scores = model.score(documents(spark, ["a\tb é", None]), broadcast_keys=1)
    expected = [
        (0, 4, 3, math.log10(3.1 * 1.1 * 0.1 * 2.1 / 7.5**4)),
        (1, 1, 1, math.log10(2.1 / 7.5)),
    ]
    assert_same_rows(collect_rows(scores), expected)


@pytest.mark.parametrize("context", ["the", "qqq", "qth"])
def test_kneser_ney_probabilities_sum_to_one(context):
    ngrams = kneser_ney.character_grams(
        pa.array([generate_text(random.Random(6), 500)]),
        kneser_ney.build_symbol_table(),
        4,
    )
    model = kneser_ney.estimate_model(*np.unique(ngrams.values, return_counts=True), 4)
    continuations = np.arange(2**16, dtype=np.uint64) + (
        int.from_bytes(context.encode("utf-16-be")) << 16
    )
    bits = kneser_ney.cross_entropies(
        Ragged(continuations, np.arange(2**16 + 1)), [model]
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_unknown_languages(awkward):
    rng = random.Random(7)
    languages = rng.choices(list(SYLLABLES), k=900)
    texts = [
        generate_text(rng, rng.randint(5, 120), language) for language in languages
    ]
    train_df = documents(
        awkward,
        texts[:600] + EDGE_CASE_TEXTS,
        languages[:600] + ["north", "north", *[None] * 7],
    )
    identifier = LanguageIdentifier.fit(train_df, sample_bytes=150_000)
    unknown_language_texts = [
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(60))
        for alphabet in ("kzmupvbd", "αβγδε")
    ]
    docs = documents(
        awkward,
        [text.upper() for text in texts[600:]]
        + unknown_language_texts
        + EDGE_CASE_TEXTS,
    )
    predictions = index_by_id(identifier.predict(docs))
    assert [predictions[doc_id].lang_pred for doc_id in range(300)] == languages[600:]
    assert sum(predictions[doc_id].rejected for doc_id in range(300)) <= 1
    assert all(
        predictions[doc_id].rejected and predictions[doc_id].score < 0.5
        for doc_id in (300, 301)
    )
    assert [
        doc_id - 302
        for doc_id, row in sorted(predictions.items())
        if row.lang_pred == "und"
    ] == [0, 1, 2, 4]
    assert all(0 <= row.score <= 1 for row in predictions.values())
    accepted_df = identifier.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert index_by_id(accepted_df).keys() == {
        doc_id for doc_id, row in predictions.items() if not row.rejected
    }
    assert_rows_processed_independently(identifier.predict, docs.where("doc_id > 290"))


def test_identifier_predicts_undetermined_without_labels_and_fits_on_one_example(spark):
    for languages, expected in (([None], ("und", True)), (["north"], ("north", False))):
        docs = documents(spark, ["ther anon"], languages)
        (row,) = records(LanguageIdentifier.fit(docs).predict(docs))
        assert (row.lang_pred, row.rejected) == expected
