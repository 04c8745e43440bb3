"""Language identification: select the character model with the lowest cross-entropy, rejecting poor fits.

Models are fitted on a bounded sample of labelled documents and broadcast. Prediction uses all letters in ``text``,
and no other input, in a single scan. Rows are scored independently, so duplicate rows get identical results. Ties
are broken alphabetically by language. Texts that are null or contain no letters are labelled ``und``, scored 0 and
rejected, as is every text if there was no usable training data. Empty input returns no rows, and other columns
may have any name.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm import kneser_ney
from fleetwake.llm.arrays import Ragged
from fleetwake.llm.frames import BATCH_BYTES, unique_column_name, make_text_udf
from fleetwake.llm.key_tables import count_keys
from fleetwake.llm.kneser_ney import character_grams, cross_entropies
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet

UNDETERMINED = "und"
SAMPLE_BYTES = 32 * 2**20
CALIBRATION_ROWS = 20_000

_CALIBRATION_FOLDS = 4
_TEMPERATURES = 2.0 ** np.arange(8)
# Small calibration sets estimate the tail poorly, so z-scores up to this value are never rejected.
_MIN_REJECTION_THRESHOLD = 6.0
_MIN_SPREAD_BITS = 0.05
# Text length at which topic and sampling noise contribute equally to the variance in cross-entropy.
_REFERENCE_LENGTH = 1000
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


class Calibration(NamedTuple):
    """Confidence and rejection parameters estimated from held-out texts.

    A text's z-score is its cross-entropy minus its language's median (``usual``), divided by ``spread``
    adjusted for text length. Texts with a z-score above ``limit`` are rejected.
    """

    usual: np.ndarray
    spread: float
    limit: float
    temperature: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_reject_rate: float,
    ) -> "Calibration":
        """Choose the rejection threshold for ``false_reject_rate`` and the temperature that minimizes log loss."""
        if not len(labels):
            return cls(np.zeros(entropies.shape[1]), 1.0, np.inf, 1.0)
        rows = np.arange(len(labels))
        label_entropies = entropies[rows, labels]
        medians = np.array(
            [
                np.median(label_entropies[labels == i]) if i in labels else np.inf
                for i in range(entropies.shape[1])
            ]
        )
        residuals = (entropies.min(axis=1) - medians[labels]) / _length_noise_factor(
            lengths
        )
        spread = max(_MAD_SCALE_FACTOR * np.median(np.abs(residuals)), _MIN_SPREAD_BITS)
        threshold = max(
            np.quantile(residuals / spread, 1 - false_reject_rate, method="higher"),
            _MIN_REJECTION_THRESHOLD,
        )
        losses = [
            -np.log(_posteriors(entropies, lengths, t)[rows, labels] + 1e-6).mean()
            for t in _TEMPERATURES
        ]
        return cls(medians, spread, threshold, _TEMPERATURES[np.argmin(losses)])

    def judge(
        self, entropies: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the confidence in each text's predicted language and whether the text is rejected."""
        z_scores = (entropies.min(axis=1) - self.usual[entropies.argmin(axis=1)]) / (
            self.spread * _length_noise_factor(lengths)
        )
        known_prob = 0.5 + 0.5 * np.tanh((self.limit - z_scores) / 2)
        return (
            _posteriors(entropies, lengths, self.temperature).max(axis=1) * known_prob,
            z_scores > self.limit,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one Kneser-Ney model per language and calibrated cross-entropy scores."""

    languages: list[str]
    models: list[kneser_ney.Model]
    calibration: Calibration | None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        order: int = 4,
        sample_bytes: int = SAMPLE_BYTES,
        false_reject_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Fit the models on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        The sample contains distinct, untruncated texts. ``sample_bytes`` is split equally across languages, but
        each gets at least one text. Calibration models are trained with a quarter of the sample held out. Up to
        ``CALIBRATION_ROWS`` held-out texts are used to set the threshold so that texts in known languages are
        rejected at about ``false_reject_rate``.
        """
        if not 1 <= order <= kneser_ney.MAX_ORDER:
            raise ValueError(f"order must be between 1 and {kneser_ney.MAX_ORDER}")
        languages, sample = _sample_by_language(labelled_docs, sample_bytes)
        if not languages:
            return cls([], [], None)
        lang_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        is_holdout = F.crc32("text") % _CALIBRATION_FOLDS == 0
        extract_ngrams = partial(
            character_grams, symbol_of=kneser_ney.build_symbol_table(), order=order
        )
        # Count each language in two parts: an even id for the training split and an odd id for the holdout.
        ngram_counts = count_keys(
            sample, extract_ngrams, 2 * lang_index + is_holdout.cast("int")
        ).toArrow()
        part_ids, ngrams, counts = (
            column.to_numpy() for column in ngram_counts.columns
        )

        def fit_model(mask: np.ndarray) -> kneser_ney.Model:
            return kneser_ney.estimate_model(
                ngrams[mask].view(np.uint64), counts[mask], order
            )

        calibration_models = [
            fit_model(part_ids == 2 * i) for i in range(len(languages))
        ]
        holdout = sample.where(is_holdout).select("text", lang_index.alias("truth"))
        models = [fit_model(part_ids // 2 == i) for i in range(len(languages))]
        return cls(
            languages,
            models,
            _calibrate(holdout, calibration_models, false_reject_rate),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` (0 to 1), ``cross_entropy`` (bits/symbol) and ``rejected`` per row."""
        return docs.select("doc_id", self._verdict(docs).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows in a known language, preserving all columns."""
        prediction_col = unique_column_name(docs, "verdict")
        return (
            docs.withColumn(prediction_col, self._verdict(docs))
            .where(~F.col(prediction_col).rejected)
            .drop(prediction_col)
        )

    def _verdict(self, docs: DataFrame) -> Column:
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        if not self.languages:
            return F.struct(*map(F.lit, (UNDETERMINED, 0.0, None, True))).cast(
                f"struct<{schema}>"
            )
        languages = np.array(self.languages, dtype=object)
        calibration = self.calibration

        def classify(entropies: np.ndarray, lengths: np.ndarray) -> dict:
            score, rejected = calibration.judge(entropies, lengths)
            is_blank = lengths == 0
            return {
                "lang_pred": np.where(
                    is_blank, UNDETERMINED, languages[entropies.argmin(axis=1)]
                ),
                "score": np.where(is_blank, 0.0, score),
                "cross_entropy": pa.array(entropies.min(axis=1), mask=is_blank),
                "rejected": rejected | is_blank,
            }

        return _score_documents(docs, self.models, classify, schema)


def _sample_by_language(
    labelled_docs: DataFrame, max_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified sample: the lowest-hash texts within each one's share of ``max_bytes``."""
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).selectExpr(
        "string(lang) AS lang",
        "text",
        "floor(32 * log2(shiftrightunsigned(xxhash64(text), 2) + 1)) AS band",
    )
    text_sizes = valid_docs.selectExpr(
        "lang", "band", "xxhash64(text)", "octet_length(text) AS size"
    ).distinct()
    band_sizes = checkpoint_to_parquet(
        text_sizes.groupBy("lang", "band").agg(F.sum("size").alias("size"))
    )
    languages = sorted(
        row.lang for row in band_sizes.select("lang").distinct().collect()
    )
    cum_sizes = band_sizes.selectExpr(
        "*", "sum(size) OVER (PARTITION BY lang ORDER BY band) AS so_far"
    )
    sampled_bands = cum_sizes.where(
        f"so_far <= {max_bytes // max(len(languages), 1)} OR so_far = size"
    ).select("lang", "band")
    return languages, checkpoint_to_parquet(
        valid_docs.join(broadcast_or_shuffle(sampled_bands), ["lang", "band"])
        .select("lang", "text")
        .distinct()
    )


def _score_documents(
    docs: DataFrame,
    models: list[kneser_ney.Model],
    build_result: Callable[..., dict],
    schema: str,
) -> Column:
    """Compute the cross-entropies of ``text`` and return ``build_result(entropies, lengths)`` as a struct column."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (kneser_ney.build_symbol_table(), models)
    )
    order = len(models[0])

    def score_batch(texts: pa.Array) -> dict:
        symbol_table, local_models = broadcast_models.value
        ngrams = character_grams(texts, symbol_table, order)
        return build_result(cross_entropies(ngrams, local_models), ngrams.lengths)

    return make_text_udf(score_batch, schema, BATCH_BYTES // 2)("text")


def _calibrate(
    holdout: DataFrame, models: list[kneser_ney.Model], false_reject_rate: float
) -> Calibration:
    scores = _score_documents(
        holdout,
        models,
        lambda entropies, n: {"bits": list(entropies), "n": n},
        "bits array<double>, n long",
    )
    scored_docs = holdout.select(
        scores.alias("fit"), "truth", F.md5("text").alias("draw")
    )
    sample = (
        scored_docs.orderBy("draw", "truth")
        .limit(CALIBRATION_ROWS)
        .select("fit.*", "truth")
        .toArrow()
    )
    entropies = Ragged.of_lists(sample["bits"]).values.reshape(-1, len(models))
    return Calibration.fit(
        entropies, sample["n"].to_numpy(), sample["truth"].to_numpy(), false_reject_rate
    )


def _length_noise_factor(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _REFERENCE_LENGTH / np.maximum(lengths, 1))


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)
