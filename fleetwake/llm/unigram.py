"""A unigram model with additive smoothing, used as the baseline for other language models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged, split_words
from fleetwake.llm.key_tables import (
    MAX_BROADCAST_KEYS,
    count_keys,
    select_most_frequent,
    sum_by_document,
)
from fleetwake.workspace import checkpoint_to_parquet

_END_KEY = 0


@dataclass(frozen=True)
class UnigramModel:
    """Counts of all training tokens, keyed by 64-bit hash.

    A text is tokenized into words (split on ASCII whitespace, A to Z lowercased) plus an end marker, so
    a null or empty text has one token. Duplicate rows are counted and scored once per occurrence.
    """

    counts: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> "UnigramModel":
        counts = checkpoint_to_parquet(count_keys(train_df, _hash_tokens).drop("part"))
        return cls(
            counts, *counts.selectExpr("zeroifnull(sum(count))", "count(*)").first()
        )

    def score(
        self,
        docs: DataFrame,
        smoothing: float = 0.1,
        broadcast_keys: int = MAX_BROADCAST_KEYS,
        carried: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``carried`` columns, ``n_tokens, n_known`` and ``score`` (log10 probability) for each row."""
        smoothed_total = self.tokens + smoothing * (self.vocabulary + 1)
        log_probs = self.counts.withColumn(
            "value", F.log10((F.col("count") + smoothing) / smoothed_total)
        )
        frequent_tokens = select_most_frequent(log_probs, broadcast_keys)
        sums = sum_by_document(
            docs.select(*carried, "text"),
            _hash_tokens,
            frequent_tokens,
            lambda _: log_probs,
        )
        return sums.select(
            *carried,
            sums.n_keys.alias("n_tokens"),
            (sums.n_keys - sums.n_missing).alias("n_known"),
            (
                sums.total + sums.n_missing * math.log10(smoothing / smoothed_total)
            ).alias("score"),
        )


def _hash_tokens(texts: pa.Array) -> Ragged:
    word_hashes = split_words(texts).hashes
    return Ragged.of_lengths(
        np.insert(word_hashes.values, word_hashes.offsets[1:], _END_KEY),
        word_hashes.lengths + 1,
    )
