"""Quality filtering with fixed base rules and a decision list learned from labelled documents.

Statistics and rules are native Spark expressions over whole texts, so no text is shuffled or leaves the JVM.
Words are delimited by ASCII whitespace. A null or empty text has no words and fails the base rules.
Rows are evaluated independently, so duplicates get the same result. A document with both labels counts once
per label. Empty input yields no rows, and extra columns are ignored regardless of their names.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.decision_list import DecisionList
from fleetwake.llm.frames import let

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
TRAINING_ROWS = 50_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Ratio features available to the rules, as (numerator, denominator) columns.
_RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, word, character and line counts, their ratios, and ``base_failed`` for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 8-grams that occur more than once in the text, including the first occurrence.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    patterns = {
        "n_symbols": "[#*$%&|<>]",
        "n_stops": "[.!?]",
        "n_capitals": r"\p{Lu}",
        "n_digits": "[0-9]",
    }
    counts = docs.select(
        "doc_id",
        let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _word_counts).alias(
            "words"
        ),
        let(lines, _line_counts).alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
            for name, pattern in patterns.items()
        ),
    ).select("doc_id", "words.*", "lines.*", *patterns)
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return counts.withColumns(ratios | {"base_failed": F.expr(base_failed_sql)})


def learn_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that flag low-quality documents among those that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality and null is ignored. Training uses at most
    ``training_rows`` labelled rows, sampled by id hash. No rules are learned unless both classes are present.
    """
    feature_cols = ["n_words", *_RATIOS]
    labelled = labels.where("quality IS NOT NULL").selectExpr(
        "doc_id", "int(quality) = 0 AS is_poor"
    )
    sampled = labelled.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(labelled.count() + 1)) < 2 * training_rows
    ).distinct()
    examples = (
        stats_df.where("NOT base_failed")
        .select("doc_id", *feature_cols)
        .join(sampled, "doc_id")
    )
    train_df = examples.orderBy(F.xxhash64("doc_id"), "is_poor", *feature_cols).limit(
        training_rows
    )
    data = np.array(
        train_df.select("is_poor", *feature_cols).collect(), dtype=float
    ).reshape(-1, len(feature_cols) + 1)
    return DecisionList.learn(
        dict(zip(feature_cols, data.T[1:])), data[:, 0] == 1, min_precision
    )


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``failed_rule`` (the first matching learned rule) and ``kept`` (whether the document passes all rules)."""
    evaluated = stats_df.withColumn("failed_rule", rules.first_match())
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND failed_rule IS NULL")
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _word_counts(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW)),
    )
    return _counts_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_distinct_words=F.size(F.array_distinct(words)),
        n_repeat_words=F.when(
            F.size(words) > REPEAT_WINDOW, let(windows, _count_repeated_ngram_words)
        ).otherwise(0),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near-linear."""

    def find_duplicate_positions(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1).hash == window.hash) | (
                F.get(ordered, i + 1).hash == window.hash
            )

        return F.sort_array(F.filter(ordered, is_duplicate).place)

    def count_covered(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("place"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(let(F.sort_array(indexed), find_duplicate_positions), count_covered),
    ).otherwise(0)
