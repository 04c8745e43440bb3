"""Count 64-bit keys extracted from text (words, n-grams) and sum per-key values for each document."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged, mix64, release_memory, slices
from fleetwake.llm.frames import limit_arrow_batch_size, make_text_udf
from fleetwake.workspace import checkpoint_to_parquet

KeyExtractor = Callable[[pa.Array], Ragged]
# Distinct keys and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]

MAX_BROADCAST_KEYS = 2**20

_PENDING_KEYS = 2**20


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, part_col: Column | None = None
) -> DataFrame:
    """Count the keys in ``text`` and return ``part, key, count``, where ``part`` is an integer document group id.

    Counts are aggregated map-side first, so frequent keys do not skew the shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, (keys, counts) in _combine_partial_counts(
            _iter_partial_counts(batches, extract_keys)
        ):
            columns = [
                np.full(len(keys), part_id, np.int32),
                keys.view(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["part", "key", "count"])
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        "text", (F.lit(0) if part_col is None else part_col).cast("int").alias("part")
    )
    partial_counts = texts.mapInArrow(count_partition, "part int, key long, count long")
    return partial_counts.groupBy("part", "key").agg(F.sum("count").alias("count"))


def select_most_frequent(df: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows with the highest ``count``, using a histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("count"))
    cum_rows = 0
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cum_rows += bucket_size
        if cum_rows > max_rows:
            return df.where(bucket > bucket_id)
    return df


def sum_by_document(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    frequent_keys: DataFrame,
    get_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace ``text`` with ``n_keys``, ``n_missing`` (keys without a value) and ``total`` (the sum of the values).

    ``frequent_keys`` (``key, value``) must be bounded in size, as it is broadcast to resolve most keys during the
    scan. The remaining rare keys are joined with ``get_values(keys)``, which must return ``key, value`` for at least
    the keys that have a value. This supports lookup tables of any size without truncating them or shuffling text.
    """
    lookup = frequent_keys.select("key", "value").toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(mix64(lookup["key"].to_numpy().view(np.uint64))),
            np.append(lookup["value"].to_numpy(), 0.0),
        )
    )

    def sum_frequent_values(texts: pa.Array) -> dict:
        index, values = broadcast_lookup.value
        keys = extract_keys(texts)
        positions = index.get_indexer(mix64(keys.values))
        rare_keys = Ragged(keys.values.view(np.int64), keys.offsets).where(
            positions < 0
        )
        return {
            "n_keys": keys.lengths,
            "total": keys.sums(values[positions]),
            "rare": rare_keys.to_lists(),
        }

    passthrough_cols = [column for column in docs.columns if column != "text"]
    scan_udf = make_text_udf(
        sum_frequent_values, "n_keys long, total double, rare array<long>"
    )
    scanned = docs.select(
        *passthrough_cols,
        scan_udf("text").alias("scan"),
        F.monotonically_increasing_id().alias("row")
    )
    scanned = checkpoint_to_parquet(scanned.select(*passthrough_cols, "row", "scan.*"))
    rare_keys = scanned.select("row", F.explode("rare").alias("key"))
    rare_totals = rare_keys.join(get_values(rare_keys.select("key")), "key").groupBy(
        "row"
    )
    rare_totals = rare_totals.agg(
        F.expr("count(*) AS n_found"), F.expr("sum(value) AS rest")
    )
    return scanned.join(rare_totals, "row", "left").selectExpr(
        *passthrough_cols,
        "n_keys",
        "size(rare) - zeroifnull(n_found) AS n_missing",
        "total + zeroifnull(rest) AS total"
    )


def _iter_partial_counts(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[tuple[int, KeyCounts]]:
    """Yield the part id and key counts for each small chunk of texts."""
    for batch in batches:
        for part_id in batch["part"].unique():
            texts = batch["text"].filter(pc.equal(batch["part"], part_id))
            for chunk in slices(texts):
                yield part_id.as_py(), np.unique(
                    extract_keys(texts[chunk]).values, return_counts=True
                )


def _combine_partial_counts(
    partial_counts: Iterable[tuple[int, KeyCounts]],
) -> Iterator[tuple[int, KeyCounts]]:
    """Merge partial counts by part, flushing early only when needed to keep memory bounded."""
    pending, keys_since_merge = {}, 0
    for part_id, key_counts in partial_counts:
        pending.setdefault(part_id, []).append(key_counts)
        keys_since_merge += len(key_counts[0])
        if keys_since_merge > _PENDING_KEYS:
            pending, keys_since_merge = {
                part: [_merge_counts(part_counts)]
                for part, part_counts in pending.items()
            }, 0
            if sum(len(keys) for [(keys, _)] in pending.values()) > _PENDING_KEYS:
                yield from ((part, merged) for part, [merged] in pending.items())
                pending = {}
    yield from (
        (part, _merge_counts(part_counts)) for part, part_counts in pending.items()
    )


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[sort_order], group_starts)
