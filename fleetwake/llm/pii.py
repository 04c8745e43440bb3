"""PII detection that supplements validated regex patterns with a trained character-level tagger.

The tagger is trained on a bounded sample of labelled excerpts, and its few thousand weights are serialized in the
task closure. It scans each text in full using overlapping windows. Each window is decoded independently, and the
predictions for a text are then reconciled into the highest-weight set of non-overlapping spans.

Null text is treated as empty. Rows are processed independently, so duplicate rows get identical results. Ties
between spans are broken by earliest end. Empty input returns no rows, and other columns may have any name.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged, concat_ranges
from fleetwake.llm.frames import unique_column_name, make_text_udf, with_text
from fleetwake.llm.pii_patterns import (
    PII_KINDS,
    Span,
    generate_synthetic_value,
    validated_spans,
    weak_labels,
)
from fleetwake.llm.tagger import (
    Tagger,
    constrain_transitions,
    compute_emissions,
    may_contain_span,
    encode_symbols,
    train,
    viterbi,
)

WINDOW_CHARS = 512
OVERLAP_CHARS = 64
TRAINING_EXCERPTS = 4000
TRAINING_STEPS = 500

_EXCERPT_CHARS = 96
_WINDOWS_PER_BATCH = 512
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Build weakly labelled training data (``text``, ``spans``) from unlabelled documents; see ``weak_labels``."""
    label_udf = make_text_udf(
        lambda texts: {"spans": list(map(weak_labels, _decode_texts(texts)))},
        f"spans {_SPANS_TYPE}",
    )
    return docs.select("text", label_udf("text").spans.alias("spans"))


def train_tagger(
    labelled_docs: DataFrame,
    max_excerpts: int = TRAINING_EXCERPTS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (kind, start, end), with kinds from ``PII_KINDS``.

    Up to ``max_excerpts`` short excerpts are sampled by hash, both around spans and at arbitrary offsets. The
    sample is augmented by inserting synthetic values, to cover formats and hard negatives missing from the labels.
    """
    examples = [
        (row.text, [Span(*span) for span in row.spans])
        for row in _sample_excerpts(labelled_docs, max_excerpts).collect()
    ]
    examples = examples or [("", [])]
    rng = Random(0)
    words = re.findall(
        "[a-z]{2,10}", " ".join(text for text, spans in examples if not spans)
    ) or list(PII_KINDS)
    examples += [
        _insert_synthetic_value(*rng.choice(examples), rng, words)
        for _ in range(max_excerpts)
    ]
    symbols = np.stack(
        [
            encode_symbols(text.ljust(_EXCERPT_CHARS)[:_EXCERPT_CHARS])
            for text, _ in examples
        ],
        axis=1,
    )
    tags = np.zeros(symbols.shape, np.int8)
    for example_tags, (_, spans) in zip(tags.T, examples):
        for kind, start, end in spans:
            example_tags[max(start, 0) : end] = 2 * PII_KINDS.index(kind) + 2
            example_tags[max(start, 0) : max(start + 1, 0)] -= 1
    return train(symbols, tags, len(PII_KINDS), steps)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in each row, returning ``doc_id``, ``pattern_spans`` and ``spans``.

    ``spans`` contains the pattern spans plus any tagger predictions that do not overlap them. Spans are
    (kind, start, end) with code point offsets, sorted by start and then by kind in ``PII_KINDS`` order.
    """
    detections = docs.select("doc_id", _pii_detection_column(tagger).alias("found"))
    return detections.select("doc_id", "found.pattern_spans", "found.spans")


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all other columns."""
    temp_col = unique_column_name(docs, "found")
    return with_text(
        docs.withColumn(temp_col, _pii_detection_column(tagger)),
        F.coalesce(f"{temp_col}.redacted", "text"),
    ).drop(temp_col)


def tag_texts(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Return the predicted spans for each text, reconciled across windows."""
    predictions = [[] for _ in texts]
    for row, span, weight in _iter_weighted_spans(tagger, texts):
        predictions[row].append((span, weight))
    return list(map(reconcile, predictions))


def reconcile(sightings: list[tuple[Span, float]]) -> list[Span]:
    """Merge overlapping spans of the same kind, then resolve remaining overlaps by weighted interval scheduling."""
    merged = []
    for span, weight in sorted(sightings):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_weight = merged.pop()
            span, weight = (
                prev_span._replace(end=max(prev_span.end, span.end)),
                weight + prev_weight,
            )
        merged.append((span, weight))
    merged.sort(key=lambda prediction: prediction[0].end)
    ends = [span.end for span, _ in merged]
    best_weights = [0.0]
    for span, weight in merged:
        best_weights.append(
            max(best_weights[-1], best_weights[bisect_right(ends, span.start)] + weight)
        )
    selected, remaining = [], len(merged)
    while remaining:
        if best_weights[remaining] == best_weights[remaining - 1]:
            remaining -= 1
        else:
            selected.append(merged[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _iter_weighted_spans(
    tagger: Tagger, texts: list[str]
) -> Iterator[tuple[int, Span, float]]:
    """Yield (row, span, weight) for each window's spans, weighted by span length excluding the window's margins."""
    stride = WINDOW_CHARS - OVERLAP_CHARS
    margin = OVERLAP_CHARS // 2
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // stride)
    padded = [
        (" " * margin + text).ljust(count * stride + OVERLAP_CHARS)
        for text, count in zip(texts, window_counts)
    ]
    encoded = Ragged.of_lengths(
        encode_symbols("".join(padded)), window_counts * stride + OVERLAP_CHARS
    )
    rows = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = concat_ranges(0, window_counts) * stride
    for window, tags in _iter_tagged_windows(
        tagger, encoded.values, encoded.offsets[rows] + window_offsets
    ):
        row = rows[window]
        offset = int(window_offsets[window])
        for kind, start, end in _tags_to_spans(tags):
            span = Span(
                kind,
                max(start + offset - margin, 0),
                min(end + offset - margin, len(texts[row])),
            )
            if (weight := min(span.end, offset + stride) - max(span.start, offset)) > 0:
                yield row, span, weight


def _iter_tagged_windows(
    tagger: Tagger, symbols: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, tags) for each window with a span. Few windows need decoding, so they are buffered into batches."""
    transitions, pending = constrain_transitions(tagger), {}
    batches = np.array_split(
        np.arange(len(starts)), len(starts) // _WINDOWS_PER_BATCH + 1
    )
    for batch in batches:
        scores = compute_emissions(
            tagger, symbols[starts[batch] + np.arange(WINDOW_CHARS)[:, None]]
        )
        needs_decoding = may_contain_span(scores, transitions)
        pending.update(
            zip(batch[needs_decoding], scores.transpose(2, 0, 1)[needs_decoding])
        )
        if pending and (len(pending) >= _WINDOWS_PER_BATCH or batch is batches[-1]):
            paths = viterbi(np.stack(list(pending.values()), axis=2), transitions).T
            yield from (
                (window, tags) for window, tags in zip(pending, paths) if tags.any()
            )
            pending = {}


def _tags_to_spans(tags: np.ndarray) -> Iterator[Span]:
    kinds = (tags + 1) // 2
    boundaries = np.flatnonzero(
        (np.diff(kinds, prepend=-1) != 0) | (tags % 2 == 1)
    ).tolist()
    return (
        Span(PII_KINDS[kinds[start] - 1], start, end)
        for start, end in pairwise([*boundaries, len(tags)])
        if kinds[start]
    )


def _pii_detection_column(tagger: Tagger) -> Column:
    return make_text_udf(
        partial(_detect_pii_batch, tagger),
        f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, redacted string",
    )("text")


def _detect_pii_batch(tagger: Tagger, batch: pa.Array) -> dict:
    texts = _decode_texts(batch)
    pattern_spans = list(map(validated_spans, texts))
    spans = list(map(_merge_spans, pattern_spans, tag_texts(tagger, texts)))
    return {
        "pattern_spans": pattern_spans,
        "spans": spans,
        "redacted": list(map(_redact_text, texts, spans)),
    }


def _merge_spans(certain: list[Span], tagged: list[Span]) -> list[Span]:
    covered_offsets = {
        offset for span in certain for offset in range(span.start, span.end)
    }
    return sorted(
        certain
        + [
            span
            for span in tagged
            if covered_offsets.isdisjoint(range(span.start, span.end))
        ],
        key=Span.order,
    )


def _redact_text(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sample_excerpts(labelled_docs: DataFrame, max_excerpts: int) -> DataFrame:
    """Sample up to ``max_excerpts`` labelled excerpts. Spans are rare, so excerpts around them are oversampled 10x."""
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*PII_KINDS) & (span.start < span.end)
    )
    docs = labelled_docs.where("length(text) > 0").select(
        "text", F.coalesce(valid_spans, F.array()).alias("spans")
    )
    sampled_span = "get(spans, int(pmod(xxhash64(text), greatest(size(spans), 1))))"
    with_offsets = docs.selectExpr(
        "*",
        f"""stack(2,
            1, {sampled_span}.start - pmod(xxhash64(text), {_EXCERPT_CHARS // 2}),
            10, pmod(xxhash64(text), length(text)) - {_EXCERPT_CHARS // 2}) AS (odds, near)""",
    ).where("near IS NOT NULL")
    overlapping_spans = f"filter(spans, span -> span.end > first AND span.start < first + {_EXCERPT_CHARS})"
    excerpts = with_offsets.selectExpr(
        "*", "int(greatest(near, 0)) AS first"
    ).selectExpr(
        f"substr(text, first + 1, {_EXCERPT_CHARS}) AS text",
        f"transform({overlapping_spans}, span -> (span.kind, span.start - first, span.end - first)) AS spans",
        "odds",
    )
    return (
        excerpts.distinct()
        .orderBy(F.crc32("text") * F.col("odds"), "text", "spans")
        .limit(max_excerpts)
    )


def _insert_synthetic_value(
    text: str, spans: list[Span], rng: Random, words: list[str]
) -> tuple[str, list[Span]]:
    """Insert a synthetic value at the start or after whitespace, outside any span. Return the new text and spans."""
    kind, value = generate_synthetic_value(rng, words)
    offsets = [
        match.end()
        for match in re.finditer(
            r"^|\s", text[: max(_EXCERPT_CHARS - len(value) - 2, 0)]
        )
    ]
    offsets = [
        offset
        for offset in offsets
        if not any(span.start < offset < span.end for span in spans)
    ]
    if not offsets:
        return text, spans
    offset = rng.choice(offsets)
    prefix, suffix = rng.choice(
        [("", " "), ("", " "), ("", ". "), ("", ", "), ("", "\n"), ('"', '" ')]
    )
    inserted_length = len(prefix + value + suffix)
    shifted_spans = [
        (
            span
            if span.end <= offset
            else Span(
                span.kind, span.start + inserted_length, span.end + inserted_length
            )
        )
        for span in spans
    ]
    new_spans = (
        [Span(kind, offset + len(prefix), offset + len(prefix + value))] if kind else []
    )
    return (
        text[:offset] + prefix + value + suffix + text[offset:],
        shifted_spans + new_spans,
    )
