"""Benchmark decontamination: find and remove passages of test items in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The hashes
of all benchmark word n-grams are broadcast, every document n-gram is looked up, and each hash match
is verified against the item's words. The corpus is scanned without a shuffle. A benchmark too large
for one broadcast is split into shards, at the cost of one scan per shard.

Null or empty text has no words and is never contaminated. Rows are evaluated independently, so duplicate rows
get identical results. Items without words match nothing; items with a null id match but are not listed in
``item_ids``. Text is never truncated. An empty corpus returns no rows, an empty benchmark produces no matches,
and extra columns may have any name.
"""

from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import (
    Words,
    iter_ngram_hashes,
    concat_ranges,
    hash_shingles,
    split_words,
    build_translation_table,
)
from fleetwake.llm.frames import unique_column_name, make_text_udf, with_text
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

_PUNCTUATION_TRANSLATION = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
_FILTER_BITS = 22
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, remainder string"


class ContaminationConfig(NamedTuple):
    """Contamination thresholds and the size of each broadcast benchmark shard.

    An item shorter than ``window_words`` is treated as a single n-gram. A document is contaminated if matching
    n-grams cover at least one word and at least ``percent`` of its words. A shard's index is about six times the
    size of its text.
    """

    window_words: int = 13
    percent: int = 5
    shard_bytes: int = 16 * 2**20


class _NgramIndex(NamedTuple):
    """A shard's n-grams, sorted by hash. The text of n-gram ``i`` is ``text[starts[i]:ends[i]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    text: bytes
    sizes: set[int]
    has_top_bits: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each row of ``docs_df``.

    ``benchmark_df`` has ``item_id`` and ``text``. ``item_ids`` are sorted as strings. ``spans`` are the
    contiguous ranges of matched words, as word and code point offsets with exclusive ends.
    """
    matches_df = _with_benchmark_matches(
        docs_df.select("doc_id", "text"), benchmark_df, config, "found"
    )
    is_contaminated = _is_contaminated(F.col("found"), config).alias("contaminated")
    return matches_df.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "found.item_ids",
        "found.spans",
        is_contaminated,
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated rows of ``docs_df``, leaving all columns unchanged."""
    match_col = unique_column_name(docs_df, "found")
    return (
        _with_benchmark_matches(docs_df, benchmark_df, config, match_col)
        .where(~_is_contaminated(F.col(match_col), config))
        .drop(match_col)
    )


def remove_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove every matched span from ``text``, keeping all rows of ``docs_df``."""
    match_col = unique_column_name(docs_df, "found")
    return with_text(
        _with_benchmark_matches(docs_df, benchmark_df, config, match_col),
        F.coalesce(f"{match_col}.remainder", "text"),
    ).drop(match_col)


def _is_contaminated(matches: Column, config: ContaminationConfig) -> Column:
    return (matches.n_hit > 0) & (
        100 * matches.n_hit >= config.percent * matches.n_words
    )


def _with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig,
    match_col: str,
) -> DataFrame:
    *prior_shards, last_shard_df = _shard_benchmark(benchmark_df, config.shard_bytes)
    null_matches = F.lit(None).cast(_SPANS_TYPE), F.lit(None).cast("array<string>")
    if not prior_shards:
        return docs_df.withColumn(
            match_col, _make_scan_udf(last_shard_df, config)("text", *null_matches)
        )

    def find_shard_matches(shard_df: DataFrame) -> DataFrame:
        scanned_df = docs_df.select(
            F.sha2("text", 256).alias("digest"),
            _make_scan_udf(shard_df, config)("text", *null_matches).alias("hit"),
        )
        return checkpoint_to_parquet(
            scanned_df.where("hit.n_hit > 0")
            .select("digest", "hit.spans", "hit.item_ids")
            .distinct()
        )

    agg_exprs = (
        F.flatten(F.collect_list(field)).alias(field) for field in ("spans", "item_ids")
    )
    prior_matches_df = (
        reduce(DataFrame.union, map(find_shard_matches, prior_shards))
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    prior_matches_df = broadcast_or_shuffle(
        prior_matches_df.select(F.struct("*").alias(match_col))
    )
    joined_df = docs_df.join(
        prior_matches_df, F.sha2("text", 256) == F.col(match_col).digest, "left"
    )
    return joined_df.withColumn(
        match_col,
        _make_scan_udf(last_shard_df, config)(
            "text", f"{match_col}.spans", f"{match_col}.item_ids"
        ),
    )


def _shard_benchmark(benchmark_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark until every shard fits in ``max_bytes`` or contains a single item."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    size_expr = F.expr("sum(octet_length(concat_ws(' ', item_id, text))) AS size")
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_stats = (
            items_df.groupBy(shard_id.alias("shard"))
            .agg(size_expr, F.expr("count(*) AS items"))
            .collect()
        )
        if all(row.size <= max_bytes or row.items == 1 for row in shard_stats):
            return [items_df.where(shard_id == row.shard) for row in shard_stats] or [
                items_df
            ]
        num_shards = max(
            num_shards + 1 + num_shards // 4,
            sum(row.size for row in shard_stats) // max_bytes,
        )


def _make_scan_udf(
    items_df: DataFrame, config: ContaminationConfig
) -> Callable[..., Column]:
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        tuple(_build_ngram_index(items_df.toArrow(), config.window_words))
    )
    return make_text_udf(
        lambda *columns: _scan(_NgramIndex(*broadcast_index.value), *columns),
        _MATCH_SCHEMA,
    )


def _build_ngram_index(items: pa.Table, window_words: int) -> _NgramIndex:
    normalized_texts = [
        b" ".join(text.translate(_PUNCTUATION_TRANSLATION).split())
        for text in items["text"].cast("binary").to_pylist()
    ]
    words = split_words(
        pa.array(normalized_texts, pa.binary()), _PUNCTUATION_TRANSLATION
    )
    ngrams = hash_shingles(words.hashes, window_words)
    sort_order = np.argsort(ngrams.values)
    item_indices = ngrams.row_numbers()[sort_order]
    first_words = concat_ranges(words.hashes.offsets[:-1], ngrams.lengths)[sort_order]
    ngram_sizes = np.minimum(words.hashes.lengths, window_words)[item_indices]
    has_top_bits = np.zeros(2**_FILTER_BITS, bool)
    has_top_bits[_top_bits(ngrams.values)] = True
    return _NgramIndex(
        hashes=ngrams.values[sort_order],
        starts=words.starts[first_words],
        ends=words.ends[first_words + ngram_sizes - 1],
        items=item_indices,
        item_ids=items["item_id"].to_pylist(),
        text=words.folded.values.tobytes(),
        sizes=set(np.unique(ngram_sizes).tolist()),
        has_top_bits=has_top_bits,
    )


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _iter_verified_matches(
    index: _NgramIndex, words: Words
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield ``(row, first_word, end_word, item_ids)`` for each occurrence of a benchmark n-gram."""

    @cache
    def lookup_item_ids(slot: int, phrase: bytes) -> frozenset:
        hash_matches = range(
            slot, np.searchsorted(index.hashes, index.hashes[slot], "right")
        )
        exact_matches = (
            i
            for i in hash_matches
            if index.text[index.starts[i] : index.ends[i]] == phrase
        )
        return frozenset(index.item_ids[index.items[i]] for i in exact_matches)

    offsets = words.hashes.offsets
    for size, hashes in iter_ngram_hashes(
        words.hashes.values, max(index.sizes, default=0)
    ):
        if size not in index.sizes:
            continue
        positions = np.flatnonzero(index.has_top_bits[_top_bits(hashes)])
        slots = np.searchsorted(index.hashes, hashes[positions]).clip(
            max=len(index.hashes) - 1
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        is_candidate = (index.hashes[slots] == hashes[positions]) & (
            positions + size <= offsets[rows + 1]
        )
        for position, slot, row in np.stack([positions, slots, rows], axis=1)[
            is_candidate
        ].tolist():
            ngram_bytes = words.folded.values[
                words.starts[position] : words.ends[position + size - 1]
            ]
            if item_ids := lookup_item_ids(
                slot, b" ".join(ngram_bytes.tobytes().split())
            ):
                yield row, position - offsets[row], position - offsets[
                    row
                ] + size, item_ids


def _scan(
    index: _NgramIndex, texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
) -> dict:
    words = split_words(texts, _PUNCTUATION_TRANSLATION)
    matches = list(_iter_verified_matches(index, words))
    for row, (spans, item_ids) in enumerate(
        zip(prior_spans.to_pylist(), prior_ids.to_pylist())
    ):
        matches += [
            (row, span["first_word"], span["end_word"], frozenset(item_ids))
            for span in spans or ()
        ]

    defaults = {"n_hit": 0, "item_ids": [], "spans": [], "remainder": None}
    result = {field: [value] * len(texts) for field, value in defaults.items()}
    for row, row_matches in groupby(
        sorted(matches, key=lambda match: match[:2]), key=lambda match: match[0]
    ):
        merged_spans, item_ids = [], set()
        for _, start, end, ids in row_matches:
            item_ids |= ids
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        result["n_hit"][row] = sum(end - start for start, end in merged_spans)
        result["item_ids"][row] = sorted(item_ids - {None})
        result["spans"][row], result["remainder"][row] = _remove_spans(
            texts[row].as_buffer().to_pybytes(), words, row, merged_spans
        )
    return result | {"n_words": words.hashes.lengths}


def _remove_spans(
    text: bytes, words: Words, row: int, word_spans: list[list[int]]
) -> tuple[list[tuple], str]:
    """Return the word spans with their code point offsets, and the text with those spans removed."""
    first_words, end_words = np.array(word_spans).T + words.hashes.offsets[row]
    byte_offsets = (
        np.stack([words.starts[first_words], words.ends[end_words - 1]], axis=1).ravel()
        - words.folded.offsets[row]
    ).tolist()
    parts = [
        text[start:end].decode(errors="replace")
        for start, end in zip([0, *byte_offsets], [*byte_offsets, len(text)])
    ]
    char_spans = np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2).tolist()
    return [
        (*word_span, *char_span) for word_span, char_span in zip(word_spans, char_spans)
    ], "".join(parts[::2])
