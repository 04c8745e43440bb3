"""Compare decontamination with a brute-force search for every benchmark n-gram in every document."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm import arrays, decontamination
from fleetwake.llm.decontamination import (
    ContaminationConfig,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def _tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(shard_bytes=600)]
)
def test_contamination_matches_brute_force_search(awkward, rule):
    rng = random.Random(13)
    passages = [
        generate_text(rng, count, "south") for count in (1, 5, 12, 13, 14, 40, 40)
    ]
    items = [
        *enumerate(passages, start=8),
        (100, passages[5]),
        (8, passages[0]),
        (None, "12 34"),
        (3, None),
        (4, "?!"),
    ]
    texts = EDGE_CASE_TEXTS + [
        f"{generate_text(rng, rng.randrange(300))} {rng.choice(passages)[rng.choice([0, 0, 9]) :]}"
        * rng.randrange(3)
        for _ in range(120)
    ]
    tokenized_items = [(item_id, _tokenize(text)) for item_id, text in items]
    ngrams = [
        (item_id, tokens[i : i + 13])
        for item_id, tokens in tokenized_items
        if tokens
        for i in range(max(len(tokens) - 12, 1))
    ]
    expected = []
    for doc_id, tokens in enumerate(map(_tokenize, texts)):
        hits = [
            (item_id, i, len(ngram))
            for item_id, ngram in ngrams
            for i in range(len(tokens))
            if tokens[i : i + len(ngram)] == ngram
        ]
        n_covered = len(
            {
                position
                for _, start, size in hits
                for position in range(start, start + size)
            }
        )
        item_ids = sorted({str(item_id) for item_id, *_ in hits if item_id is not None})
        expected.append(
            (
                doc_id,
                len(tokens),
                n_covered,
                item_ids,
                n_covered > 0 and 20 * n_covered >= len(tokens),
            )
        )
    result_df = find_contamination(
        documents(awkward, texts), awkward.createDataFrame(items, ITEMS_SCHEMA), rule
    )
    assert_same_rows(collect_rows(result_df.drop("spans")), expected)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays,
        "span_hashes",
        lambda data, starts, lengths: np.ones(len(starts), np.uint64),
    )
    index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "old owl"]}), 13
    )
    matches = decontamination._scan(
        index, pa.array(["an old owl sat", "red hen"]), pa.nulls(2), pa.nulls(2)
    )
    assert (matches["n_hit"], matches["item_ids"]) == ([2, 0], [["2"], []])


def test_removes_benchmark_spans_or_drops_contaminated_documents(spark):
    docs = documents(
        spark,
        ["🛰 é: RED, fox! end", "red fox" + " a" * 38, "red fox" + " a" * 39, None],
    )
    benchmark = spark.createDataFrame([(1, "red fox")], ITEMS_SCHEMA)
    matches = index_by_id(find_contamination(docs, benchmark))
    assert matches[0].spans == [{"first_word": 2, "end_word": 4, "start": 5, "end": 13}]
    cleaned = index_by_id(remove_benchmark_spans(docs, benchmark))
    assert (cleaned[0].text, cleaned[0].n_chars, cleaned[0].found, cleaned[3].text) == (
        "🛰 é: ! end",
        10,
        "kept",
        None,
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs.union(docs), benchmark)),
        collect_rows(docs.where("doc_id > 1")) * 2,
    )
