"""Check line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetwake.llm.line_dedup import drop_duplicate_lines, remove_repeated_lines
from fleetwake.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    table,
    words,
)

BLOCK_BOUNDARY_LENGTHS = [4, 5, 15, 16, 17, 32, 33, 255, 256, 257, 4500]


def _is_within_edit_distance(left, right, max_edits):
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    suffix_pairs = (
        (left[prefix_len + 1 :], right[prefix_len:]),
        (left[prefix_len:], right[prefix_len + 1 :]),
        (left[prefix_len + 1 :], right[prefix_len + 1 :]),
    )
    return left == right or (
        max_edits > 0
        and any(
            _is_within_edit_distance(*suffixes, max_edits - 1)
            for suffixes in suffix_pairs
        )
    )


def _apply_random_edit(rng, line):
    pos = rng.choice(
        [
            0,
            len(line) // 2,
            max(len(line) - 1, 0),
            len(line),
            16,
            rng.randrange(len(line) + 1),
        ]
    )
    return line[:pos] + rng.choice(["", "a", "é", "🛰"]) + line[pos + rng.randrange(2) :]


@pytest.mark.parametrize(
    "max_edits, lengths", [(0, [9]), (1, BLOCK_BOUNDARY_LENGTHS), (2, [6, 12])]
)
def test_removes_lines_within_edit_distance_of_earlier_line(spark, max_edits, lengths):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("aabé ", k=length)) for length in lengths * 3]
    for _ in range(500):
        line = _apply_random_edit(rng, rng.choice(lines))
        lines.append(_apply_random_edit(rng, line) if rng.random() < 0.3 else line)
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS[:-1]

    expected, seen_lines = [], []
    for doc_id, text in enumerate(texts):
        doc_lines, removed = [] if text is None else text.split("\n"), []
        for i, line in enumerate(doc_lines):
            if line.strip(" \t\x0b\r"):
                if any(
                    _is_within_edit_distance(
                        line, seen, max_edits * (min(len(line), len(seen)) >= 5)
                    )
                    for seen in seen_lines
                ):
                    removed.append(i)
                seen_lines.append(line)
        deduped_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        expected.append((doc_id, text and deduped_text, len(doc_lines), removed))
    assert_same_rows(
        collect_rows(
            remove_repeated_lines(documents(spark, texts), max_edits, near_chars=5)
        ),
        expected,
    )


def test_preserves_other_columns_and_drops_fully_duplicated_documents(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    ids = [None, 1, 1, 2, 3, 4, 5]
    texts = [
        "shared",
        "shared\nown",
        "shared\nown",
        "own\n\n",
        None,
        long_text,
        f"{long_text}!",
    ]
    expected = [
        (None, "shared", 6),
        (1, "own", 3),
        (1, "own", 3),
        (3, None, None),
        (4, long_text, len(long_text)),
    ]
    actual = collect_rows(
        drop_duplicate_lines(documents(spark, texts, ids=ids)).drop("lang", "source")
    )
    assert_same_rows(
        actual, [(*row, *["kept"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected]
    )


def test_deduplicates_large_document_in_linear_time(spark):
    lines = [f"line {i}" for i in range(50_000)]
    (row,) = remove_repeated_lines(documents(spark, ["\n".join(lines * 2)])).collect()
    assert row.text == "\n".join(lines)


def test_query_and_pipeline_remove_paragraph_with_one_word_changed(spark, tmp_path):
    # The paragraph and its modified copies are synthetic.
    line = words(random.Random(4), 87)
    original, one_edit, two_edits = map(
        " ".join,
        (line, [*line[:40], "changed", *line[41:]], ["two", *line[1:-1], "changes"]),
    )
    texts = [original, f"{one_edit}\nown", two_edits]
    pq.write_table(table(texts), tmp_path / "documents.parquet")
    pipeline_df = corpus_pipeline.deduplicate_lines(
        spark, documents(spark, texts), str(tmp_path)
    )
    for result_df in (deduplicated_lines(spark, str(tmp_path)), pipeline_df):
        assert_same_rows(
            collect_rows(result_df.select("doc_id", "text")),
            [(0, original), (1, "own"), (2, two_edits)],
        )


def test_removes_lines_within_one_word_edit_of_earlier_line(spark):
    # The lines and their corruptions are synthetic.
    rng = random.Random(5)
    token_lists = [
        words(rng, count) for count in [1, 2, 3, 4, 5, 6, 8, 9, 64, 65, 66, 1100] * 2
    ]
    for _ in range(500):
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.choice(
                [0, 4, len(tokens) // 2, len(tokens), rng.randrange(len(tokens) + 1)]
            )
            tokens[pos : pos + rng.randrange(2)] = rng.choice(
                [[], tokens[pos : pos + 1], words(rng, 1, "east")]
            )
        token_lists.append(tokens)
    lines = [
        rng.choice([" ", " ", " ", "\t "]).join(tokens) for tokens in token_lists
    ] + ["x" * 30, "y" * 30]
    rng.shuffle(lines)

    def is_near_duplicate(line, seen):
        if _is_within_edit_distance(line, seen, min(len(line), len(seen)) >= 20):
            return True
        line_words = line.split()
        seen_words = seen.split()
        return (
            _is_within_edit_distance(line_words, seen_words, 1)
            and len(" ".join((Counter(line_words) & Counter(seen_words)).elements()))
            >= 20
        )

    expected = [
        pos
        for pos, line in enumerate(lines)
        if line and any(is_near_duplicate(line, seen) for seen in lines[:pos])
    ]
    (row,) = remove_repeated_lines(
        documents(spark, ["\n".join(lines)]), word_edit=True
    ).collect()
    assert row.removed_lines == expected
