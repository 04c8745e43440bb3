"""Tests for PII patterns, the neural tagger and its decoding. All addresses, numbers and credentials are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from fleetwake.llm import tagger as network
from fleetwake.llm.pii import (
    find_personal_data,
    label_by_patterns,
    reconcile,
    redact_personal_data,
    tag_texts,
    train_tagger,
)
from fleetwake.llm.pii_patterns import Span, generate_synthetic_value, validated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_processed_independently,
    index_by_id,
    documents,
    generate_text,
    words,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(
            int(char)
            for i, digit in enumerate(digits)
            for char in str(digit * (1 + i % 2))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _generate_text_with_pii(rng):
    kind, value = generate_synthetic_value(rng, words(rng, 9))
    prefix = generate_text(rng, rng.randrange(200)) + " "
    spans = [Span(kind, len(prefix), len(prefix + value))] if kind else []
    return f"{prefix}{value} {generate_text(rng, rng.randrange(30))}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(9)
    values = ["", "ann@mail.example", "10.0.0.7"]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(values)} {generate_text(rng, 30)}"
        for _ in range(400)
    ]
    return train_tagger(label_by_patterns(documents(spark, texts + EDGE_CASE_TEXTS)))


def test_linear_scan_matches_reference_patterns():
    rng, seen_kinds = random.Random(10), set()
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                [*"a@.+- (é0", "1.", "255.", "256", "0007", "4111", "55512", "b.c"],
                k=30,
            )
        )
        matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            Span(kind, *match.span())
            for kind, match in matches
            if _is_valid(kind, match[0])
        ]
        assert validated_spans(text) == sorted(expected, key=lambda span: span.start)
        seen_kinds |= {span.kind for span in expected}
    assert seen_kinds == REFERENCE_PATTERNS.keys()
    assert validated_spans("9" * 300_000 + "a@" * 100_000) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.Tagger(
        *(array.astype(float) for array in network.init_tagger(1, rng))
    )
    symbols = rng.integers(3, size=(5, 2))
    tags = np.array([[0, 1, 2, 2, 0], [1, 1, 2, 0, 0]]).T
    loss, gradients = network.loss_and_gradients(weights, symbols, tags)
    for name, gradient in gradients._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = network.loss_and_gradients(
            weights._replace(**{name: getattr(weights, name) + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_finds_best_path_and_skipped_windows_have_no_spans():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 300))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 8, 300)
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        scores[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_paths = paths[path_scores.argmax(axis=0)]
    assert (network.viterbi(scores, transitions).T == best_paths).all()
    skipped = ~network.may_contain_span(scores, transitions)
    assert skipped.any() and not best_paths[skipped].any()


def test_reconcile_merges_same_kind_overlaps_and_resolves_conflicts_by_weight():
    spans = [
        Span("card", 0, 9),
        Span("card", 4, 16),
        Span("phone", 10, 22),
        Span("ip", 20, 27),
    ]
    assert reconcile(list(zip(spans, [5, 11, 12, 7]))) == [
        Span("card", 0, 16),
        Span("ip", 20, 27),
    ]


def test_detects_unseen_values_across_window_boundaries(tagger):
    rng = random.Random(11)
    texts, expected = zip(*(_generate_text_with_pii(rng) for _ in range(600)))
    assert (
        np.mean(
            [
                actual == spans
                for actual, spans in zip(tag_texts(tagger, list(texts)), expected)
            ]
        )
        > 0.95
    )
    filler = generate_text(rng, 200)
    actual = tag_texts(
        tagger, [f"{filler[:offset]} 202-555-0143 anon" for offset in range(400, 520)]
    )
    assert actual == [
        [Span("phone", offset + 1, offset + 13)] for offset in range(400, 520)
    ]
    assert not any(tag_texts(tagger, [generate_text(rng, 500) for _ in range(100)]))


def test_detects_and_redacts_both_pattern_and_tagger_spans(awkward, tagger):
    texts = [
        "🛰 ther bo@mail.example anon (202) 555-0143 ea",
        *EDGE_CASE_TEXTS[:3],
        " anon" * 60_000 + " 10.1.2.3",
    ]
    docs_df = documents(awkward, texts)
    detected = index_by_id(find_personal_data(docs_df, tagger))
    assert [tuple(span.values()) for span in detected[0].spans] == [
        ("email", 7, 22),
        ("phone", 28, 42),
    ]
    assert [len(detected[doc_id].pattern_spans) for doc_id in range(5)] == [
        1,
        0,
        0,
        0,
        1,
    ]
    redacted = index_by_id(redact_personal_data(docs_df, tagger))
    assert (redacted[0].text, redacted[0].n_chars, redacted[0].found) == (
        "🛰 ther [EMAIL] anon [PHONE] ea",
        30,
        "kept",
    )
    assert [redacted[doc_id].text for doc_id in (1, 2, 3)] == EDGE_CASE_TEXTS[:3]
    assert_rows_processed_independently(
        lambda df: find_personal_data(df, tagger), docs_df.where("doc_id < 4")
    )
