"""Exact and near-duplicate line removal, implemented entirely in Spark SQL.

Two lines within edit distance k become equal after deleting at most k characters from each (Bocek et al., 2007).
Each line emits its hashed deletion variants as join keys. Candidate pairs are verified by edit distance, and the
later line is dropped. Lines that produce a variant by deleting the same positions are equidistant from any third
line, so only the earliest is joined, which avoids expanding a group into all of its pairs.

A line of n characters has n single-deletion variants, most of which match nothing. Variants are therefore generated
hierarchically: whole blocks are deleted first, and a block is subdivided only if another line shares its surrounding
context. This pruning has no false negatives and keeps the cost linear in line length.

Near-duplicate paragraphs tend to differ by a word rather than a character, so the same steps also run on word arrays.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.frames import let, unique_column_name, with_text
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.workspace import checkpoint_to_parquet, releasing_steps

NEAR_CHARS = 20

_NUM_BLOCKS = 16
_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


class _EditUnit(NamedTuple):
    """Length function, slice function and minimum block size for a sequence of characters or words."""

    size: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]
    block: int

    def around(
        self, sequence: Column, start: Column, width: Column | int
    ) -> tuple[Column, Column]:
        """Return the prefix and suffix around the ``width`` units at zero-based offset ``start``."""
        return self.part(sequence, F.lit(1), start), self.part(
            sequence, start + width + 1, self.size(sequence)
        )


_CHAR_UNIT = _EditUnit(F.length, F.substr, 16)
_WORD_UNIT = _EditUnit(F.size, F.slice, 4)


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    near_chars: int = NEAR_CHARS,
    word_edit: bool = False,
) -> DataFrame:
    """Deduplicate lines across ``docs``, returning ``doc_id``, ``text``, ``n_lines`` and ``removed_lines`` per row.

    Lines are split on newlines, numbered from 0 and ordered by ``doc_id`` (nulls first) and line number. A line is
    removed if it equals any earlier line, retained or not, or if both have at least ``near_chars`` characters and
    are within ``max_edits`` insertions, deletions and substitutions. Use ``max_edits > 1`` only for short lines,
    because the number of variants grows as ``length ** max_edits``.

    With ``word_edit``, a line is also removed if it differs from an earlier line by at most one inserted, deleted
    or substituted word. Words are split on ASCII whitespace. The shared words, joined by spaces, must have at least
    ``near_chars`` characters; otherwise any two single-word lines would match.

    Blank lines and null texts are preserved. Rows with the same ID and text count as one document and get identical
    results. Different texts with the same ID are ordered by hash. Lines are compared in full regardless of length.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    flagged = _with_duplicate_line_numbers(
        docs.select("doc_id", "text"), max_edits, near_chars, word_edit, "removed_lines"
    )
    return flagged.select(
        "doc_id",
        _text_without_lines(F.col("removed_lines")).alias("text"),
        F.zeroifnull(F.array_size(F.split("text", "\n"))).cast("long").alias("n_lines"),
        "removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    near_chars: int = NEAR_CHARS,
    word_edit: bool = False,
) -> DataFrame:
    """Remove duplicate lines from ``docs``, preserving all columns and dropping rows that become blank as a result."""
    temp_col = unique_column_name(docs, "repeats")
    deduplicated = with_text(
        _with_duplicate_line_numbers(docs, max_edits, near_chars, word_edit, temp_col),
        _text_without_lines(F.col(temp_col)),
    )
    return deduplicated.where(
        (F.size(temp_col) == 0) | F.col("text").rlike(_NON_BLANK_PATTERN)
    ).drop(temp_col)


def _document_key() -> Column:
    return F.struct("doc_id", F.hash("text").alias("version"))


def _explode_lines(docs: DataFrame, lines: Column) -> DataFrame:
    """Return one row per line with its ``document`` key. A separate projection avoids rehashing the text per line."""
    return docs.withColumn("document", _document_key()).select("document", lines)


def _text_without_lines(line_numbers: Column) -> Column:
    """Return ``text`` with the lines at ``line_numbers`` removed."""

    def get_remaining_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.when(
        F.size(line_numbers) > 0,
        F.concat_ws("\n", let(F.split("text", "\n"), get_remaining_lines)),
    ).otherwise(F.col("text"))


def _select_lines(lines: Column) -> Column:
    return F.transform(
        "numbers",
        lambda number: F.struct(number.alias("number"), lines[number].alias("core")),
    )


def _with_duplicate_line_numbers(
    docs: DataFrame, max_edits: int, near_chars: int, word_edit: bool, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sorted line numbers of each document's duplicate lines."""
    flagged = _join_line_numbers(
        docs,
        _find_duplicate_lines(docs, max_edits, near_chars, word_edit),
        output_col,
        "left",
    )
    return flagged.withColumn(
        output_col, F.coalesce(output_col, F.array().cast("array<int>"))
    )


@releasing_steps
def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, near_chars: int, word_edit: bool
) -> DataFrame:
    blocking_keys = _half_blocking_keys(F.col("line"), _CHAR_UNIT)
    if word_edit:
        blocking_keys = F.concat(
            blocking_keys,
            let(
                _split_line_words(F.col("line")),
                partial(_half_blocking_keys, unit=_WORD_UNIT),
            ),
        )
    lines = _explode_lines(
        docs, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    occurrences = lines.where(F.col("line").rlike(_NON_BLANK_PATTERN)).select(
        F.struct("document", "number").alias("place"),
        F.struct(
            F.xxhash64("line").alias("hash"), F.crc32("line").alias("check")
        ).alias("digest"),
        F.when(F.length("line") >= near_chars, blocking_keys).alias("halves"),
    )
    distinct_lines = checkpoint_to_parquet(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("halves").alias("halves"),
        )
    )
    duplicate_digests = broadcast_or_shuffle(
        distinct_lines.where("copies > 1").select("digest", "first")
    )
    duplicates = (
        occurrences.join(duplicate_digests, "digest")
        .where("place != first")
        .select("place")
    )
    if max_edits or word_edit:
        candidates = _find_candidate_lines(docs, distinct_lines, max_edits)
        if max_edits:
            duplicates = duplicates.union(
                _find_char_near_duplicates(candidates, max_edits)
            )
        if word_edit:
            duplicates = duplicates.union(
                _find_word_near_duplicates(candidates, near_chars)
            )
    return _collect_line_numbers(duplicates)


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return positions.groupBy("place.document").agg(
        F.sort_array(F.collect_set("place.number")).alias("numbers")
    )


def _join_line_numbers(
    docs: DataFrame, line_numbers: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join ``line_numbers`` to ``docs`` on the ``document`` key, adding its ``numbers`` array as ``output_col``."""
    lookup = broadcast_or_shuffle(line_numbers.select(F.struct("*").alias(output_col)))
    return docs.join(
        lookup, _document_key() == F.col(output_col).document, how
    ).withColumn(output_col, F.col(output_col).numbers)


def _split_line_words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s"), "")


def _half_blocking_keys(line: Column, unit: _EditUnit) -> Column:
    """Hash each half of the line into blocking keys that match lines of the same length or one unit shorter."""
    length, keys = unit.size(line), []
    for match_length in (length, length - 1):
        prefix, suffix = unit.around(
            line, (match_length / 2).cast("int"), length - match_length
        )
        keys += [F.xxhash64(match_length, prefix), F.xxhash64(-match_length, suffix)]
    return F.array(*keys)


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position (``place``) and text (``core``) of each line that may have a near duplicate."""
    if max_edits <= 1:
        blocking_keys = distinct_lines.select(
            F.col("first").alias("place"), F.posexplode("halves").alias("at", "context")
        )
        candidates = _filter_shared_context(
            blocking_keys.selectExpr("place", "context", "int(at % 4 >= 2) AS extra")
        )
    else:
        candidates = distinct_lines.where("halves IS NOT NULL").selectExpr(
            "first AS place"
        )
    candidate_docs = _join_line_numbers(
        docs.select("doc_id", "text"),
        checkpoint_to_parquet(_collect_line_numbers(candidates)),
        "numbers",
        "inner",
    )
    lines = _explode_lines(
        candidate_docs, F.inline(let(F.split("text", "\n"), _select_lines))
    ).distinct()
    return checkpoint_to_parquet(
        lines.selectExpr("struct(document, number) AS place", "core")
    )


def _extract_edit_segments(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """Return the segments (``core``) where lines may differ by one edit, each with a hash of its ``context``."""
    length = unit.size(F.col("core"))
    # extra = 0 matches lines of the same length; extra = 1 matches lines one unit shorter.
    segments = lines.selectExpr("*", "explode(array(0, 1)) AS extra")
    segments = segments.withColumn("context", F.xxhash64(length - F.col("extra")))
    max_length = lines.select(F.zeroifnull(F.max(length))).first()[0]
    while max_length > unit.block:
        segments = checkpoint_to_parquet(
            _filter_shared_context(_blocks(segments, unit))
        )
        max_length = -(-max_length // _NUM_BLOCKS)
    return segments


def _blocks(segments: DataFrame, unit: _EditUnit) -> DataFrame:
    """Split each segment into one row per block, hashing the rest of the segment into the block's ``context``."""
    core, extra, start, width = map(F.col, ("core", "extra", "start", "width"))
    match_length = unit.size(core) - extra
    with_width = segments.withColumn(
        "width",
        F.greatest(F.ceil(match_length / _NUM_BLOCKS), F.lit(unit.block)).cast("int"),
    )
    exploded = with_width.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.greatest(match_length - 1, F.lit(0)), width)),
    )
    context = F.xxhash64("context", start, *unit.around(core, start, width + extra))
    blocks = exploded.withColumns(
        {"context": context, "core": unit.part(core, start + 1, width + extra)}
    )
    return blocks.drop("start", "width")


def _filter_shared_context(df: DataFrame) -> DataFrame:
    """Keep rows whose ``context`` occurs more than once, including at least once with ``extra = 0``."""
    contexts = df.groupBy("context").agg(
        F.expr("count(*) > 1 AND min(extra) = 0 AS is_shared")
    )
    return df.join(
        broadcast_or_shuffle(
            checkpoint_to_parquet(contexts.where("is_shared").select("context"))
        ),
        "context",
        "left_semi",
    )


def _find_char_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines verified to be within ``max_edits`` character edits of an earlier line."""
    segments = (
        _extract_edit_segments(lines, _CHAR_UNIT)
        if max_edits == 1
        else lines.selectExpr("*", "0L AS context")
    )
    variants = segments.selectExpr(
        "place", "context", "core", "core AS variant", "array(1) AS deleted"
    )
    for _ in range(max_edits):
        # Delete left to right so each set of positions is generated once. Position 0 means no further deletions.
        next_positions = "filter(sequence(1, length(variant) + 1), at -> at BETWEEN deleted[0] AND length(variant))"
        variants = variants.selectExpr(
            "*",
            f"explode(IF(deleted[0] = 0, array(0), array_append({next_positions}, 0))) AS at",
        )
        variants = variants.selectExpr(
            "place",
            "context",
            "core",
            "IF(at = 0, variant, overlay(variant, '', at, 1)) AS variant",
            "array_prepend(deleted, at) AS deleted",
        )
    return (
        _find_candidate_pairs(variants)
        .where(F.levenshtein("core", "earlier.core", max_edits) >= 0)
        .select("place")
    )


def _find_word_near_duplicates(lines: DataFrame, near_chars: int) -> DataFrame:
    """Return the positions of lines verified to be within one word edit of an earlier line."""
    core, deleted = F.col("core"), F.col("deleted")
    tokenized = lines.withColumn("core", _split_line_words(core)).withColumn(
        "chars", F.length(F.concat_ws(" ", core))
    )
    # Position 0 means no word is deleted.
    segments = _extract_edit_segments(
        checkpoint_to_parquet(tokenized), _WORD_UNIT
    ).selectExpr("*", "explode(sequence(0, size(core))) AS deleted")
    eligible = segments.where(
        f"chars - IF(deleted = 0, 0, length(core[deleted - 1]) + 1) >= {near_chars}"
    )
    variant = F.when(deleted == 0, core).otherwise(
        F.concat(*_WORD_UNIT.around(core, deleted - 1, 1))
    )
    candidates = _find_candidate_pairs(eligible.withColumn("variant", variant))
    return candidates.where(
        _is_within_one_word_edit(core, F.col("earlier.core"))
    ).select("place")


def _is_within_one_word_edit(left: Column, right: Column) -> Column:
    """Check whether the arrays match after skipping the first mismatch in the longer one, or in both if equally long."""
    first_mismatch = F.array_position(
        F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
    ).cast("int")

    def get_suffix(words: Column, other_words: Column) -> Column:
        return F.slice(
            words,
            first_mismatch + (F.size(words) >= F.size(other_words)).cast("int"),
            F.size(words),
        )

    return get_suffix(left, right) == get_suffix(right, left)


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each line with ``earlier`` lines that share a variant, using only the earliest per deletion pattern."""
    keyed = variants.selectExpr(
        "xxhash64(context, variant) AS key",
        "xxhash64(deleted) AS pattern",
        "place",
        "core",
    )
    earliest = (
        keyed.groupBy("key", "pattern")
        .agg(F.expr("min(struct(place, core)) AS earlier"))
        .drop("pattern")
    )
    return keyed.join(earliest, "key").where("earlier.place < place")
