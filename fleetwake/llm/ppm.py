"""Language model scoring with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

Each byte is encoded in the longest context in which it was observed. Every longer context in the model costs an
escape, whose count is the number of distinct symbols in that context (method C). Symbols of an escaped context
are excluded from shorter contexts, and the root falls back to a uniform distribution over the remaining bytes.

The trie is pretrained, unpruned, and stored in two DataFrames, so it need not fit on one machine. A *gram* is
a context and its symbol, packed into an integer with the symbol in the lowest byte. A node has at most
256 symbols and 256 children, so the joins between levels have no hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged, pack_ngrams, encode_utf8
from fleetwake.llm.key_tables import (
    MAX_BROADCAST_KEYS,
    count_keys,
    select_most_frequent,
    sum_by_document,
)
from fleetwake.sources.files import publishing
from fleetwake.workspace import checkpoint_to_parquet

ORDER = 4

_ALPHABET_SIZE = 256
_MAX_ORDER = 6
# This byte never occurs in UTF-8, so it is safe to use as the end-of-text marker.
_END_SYMBOL = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A byte-context trie: ``symbols`` (depth, gram, count, mass) and ``escapes`` (depth, context, escape).

    ``mass`` is the sum of a context's symbol counts and its escape count. ``escape`` is the log10 of the product
    of the escape probability and the renormalization factor that exclusion applies to the next shorter context.

    An end symbol is appended to every text, so a null or empty text is scored as that one symbol. Duplicate rows
    are counted and scored once per occurrence. A model trained on empty input uses eight bits per symbol. Texts
    are never truncated. Empty input yields no rows, and extra columns are ignored regardless of their names.
    """

    order: int
    symbols: DataFrame
    escapes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, order: int = ORDER) -> "PpmModel":
        """Fit the model on the ``text`` column, using contexts of up to ``order`` bytes."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        max_order_counts = count_keys(train_df, partial(_byte_ngrams, order=order))
        counts = (
            _explode_suffixes(max_order_counts, order)
            .groupBy("depth", "gram")
            .agg(F.sum("count").alias("count"))
        )
        symbols = checkpoint_to_parquet(
            counts.selectExpr(
                "*",
                "sum(count + 1) OVER (PARTITION BY depth, shiftright(gram, 8)) AS mass",
            )
        )
        parents = symbols.selectExpr(
            "depth + 1 AS depth",
            "gram AS shorter",
            "count AS excluded",
            "mass AS whole",
        )
        contexts = (
            symbols.selectExpr(
                "*",
                "shiftright(gram, 8) AS context",
                f"{_suffix_sql('gram', 'depth')} AS shorter",
            )
            .join(parents, ["depth", "shorter"], "left")
            .fillna({"excluded": 1, "whole": _ALPHABET_SIZE})
            .groupBy("depth", "context")
        )
        escape_sql = "log10(count(*) / max(mass) * max(whole) / greatest(max(whole) - sum(excluded), 1)) AS escape"
        return cls(order, symbols, contexts.agg(F.expr(escape_sql)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PpmModel":
        """Load a model written by ``save``."""
        symbols, escapes = (
            spark.read.parquet(f"{path}/{name}") for name in ("symbols", "escapes")
        )
        return cls(
            symbols.selectExpr("zeroifnull(max(depth))").first()[0], symbols, escapes
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        with publishing(self.symbols.sparkSession, path) as staging_dir:
            self.symbols.write.parquet(f"{staging_dir}/symbols")
            self.escapes.write.parquet(f"{staging_dir}/escapes")

    def score(
        self,
        docs: DataFrame,
        broadcast_keys: int = MAX_BROADCAST_KEYS,
        carried: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``carried`` columns, ``n_symbols, score, code_bits`` and ``bits_per_symbol`` for each row.

        ``score`` is the log10 probability.
        """
        max_order_ngrams = self.symbols.where(F.col("depth") == self.order)
        max_order_ngrams = max_order_ngrams.selectExpr(
            "gram AS key", "count", "log10(count / mass) AS value"
        )
        frequent_ngrams = select_most_frequent(max_order_ngrams, broadcast_keys)
        extract_ngrams = partial(_byte_ngrams, order=self.order)
        sums = sum_by_document(
            docs.select(*carried, "text"),
            extract_ngrams,
            frequent_ngrams,
            self._log_probabilities,
        )
        bits = -sums.total * math.log2(10)
        return sums.select(
            *carried,
            sums.n_keys.alias("n_symbols"),
            sums.total.alias("score"),
            bits.alias("code_bits"),
            (bits / sums.n_keys).alias("bits_per_symbol"),
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability (``value``) of each distinct n-gram (``key``), backing off as needed."""
        suffixes = checkpoint_to_parquet(
            _explode_suffixes(ngrams, self.order)
            .select("depth", "gram")
            .distinct()
            .join(self.symbols, ["depth", "gram"], "left")
            .withColumn("context", F.shiftright("gram", 8))
            .join(self.escapes, ["depth", "context"], "left")
            .selectExpr(
                "depth",
                "gram",
                "log10(count / mass) AS coded",
                "zeroifnull(escape) AS escape",
            )
        )
        # Start from the uniform distribution. At each depth, an unseen n-gram adds its escape to its suffix's score.
        scores = ngrams.sparkSession.range(1).selectExpr(
            "id AS key", f"-log10({_ALPHABET_SIZE}) AS value"
        )
        for depth in range(self.order + 1):
            level_df = suffixes.where(F.col("depth") == depth).withColumn(
                "key", F.expr(_suffix_sql("gram", "depth"))
            )
            scores = level_df.join(scores, "key").selectExpr(
                "gram AS key", "coalesce(coded, escape + value) AS value"
            )
        return scores


def _byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return the packed n-gram at each byte. Adding one wraps the end symbol to zero, matching the left padding."""
    encoded = encode_utf8(texts, _END_SYMBOL)
    return pack_ngrams(Ragged(encoded.values + 1, encoded.offsets), order + 1)


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each full-length ``key`` into one suffix ``gram`` per ``depth``."""
    exploded = ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
    return exploded.withColumn("gram", F.expr(_suffix_sql("key", "depth + 1")))


def _suffix_sql(packed_col: str, n_bytes: str) -> str:
    return f"({packed_col} & (shiftleft(1L, 8 * ({n_bytes})) - 1))"
