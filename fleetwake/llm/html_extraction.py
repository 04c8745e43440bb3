"""Extract the main text of web pages by diffing each page against its nearest neighbors on the same host.

Pages with similar URL paths use the same template, so lines they share in the same order are boilerplate. Pages on
a host with identical lines are deduplicated, keeping the first path. Pages are range-partitioned and sorted by host
and path, which avoids skew from large hosts. Each page is aligned with its two nearest neighbors by longest common
subsequence (LCS), and lines shared with both are removed. The alignment uses only line hashes.

Diffing alone would keep ads and comments, which vary between pages, and would remove a paragraph that two articles
happen to share. Explicit markup therefore takes precedence (see ``html_lines``).
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.frames import make_text_udf
from fleetwake.llm.html_lines import Line, extract_page_lines
from fleetwake.operators.groups import group_bounds, map_sorted_groups
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.operators.ranking import with_row_number
from fleetwake.operators.winners import first_per_key
from fleetwake.workspace import checkpoint_to_parquet, releasing_steps

CHUNK_PAGES = 64

_MAX_REFERENCE_PAGES = 2
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)


class _PageFingerprint(NamedTuple):
    """A page's sort position within its host, and its line hashes."""

    outline: bytes
    position: int
    is_home: bool
    path: str
    lines: list[int]


def extract_main_text(pages: DataFrame, chunk_pages: int = CHUNK_PAGES) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_shared_lines`` for each row of ``pages`` (page_id, url, html).

    Blocks are joined with newlines in page order. Null HTML produces empty text. A page with no host, or the only
    page on its host, has no reference pages and is extracted from its markup alone. Duplicate rows and other copies
    get identical results and are not used as each other's reference. Distance ties go to the earlier page. Pages
    are parsed in full regardless of length or nesting depth. Empty input returns no rows, and extra columns of any
    name are ignored.
    """
    keyed_df = pages.select(
        "page_id",
        "url",
        "html",
        F.unhex(F.md5(F.concat_ws(" ", "url", "html"))).alias("page"),
    )
    joined_df = keyed_df.join(
        broadcast_or_shuffle(_find_template_lines(keyed_df, chunk_pages)),
        "page",
        "left",
    )
    extracted_df = joined_df.withColumn(
        "found", make_text_udf(_remove_template_lines, "text string")("html", "shared")
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "found.text",
        "bigint(length(found.text)) AS n_chars",
        "bigint(zeroifnull(array_size(shared))) AS n_shared_lines",
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    common_lines = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common_lines]
    left, right = [left[i] for i in indices], [
        line for line in right if line in common_lines
    ]
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return indices
    mid = len(left) // 2
    split = int(
        np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    head = longest_common_subsequence(left[:mid], right[:split])
    tail = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in head] + [indices[mid + i] for i in tail]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_lines = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_lines == line))
        )
    return lengths


@releasing_steps
def _find_template_lines(pages: DataFrame, chunk_pages: int) -> DataFrame:
    """Return ``page`` and ``shared`` (template line indices) for each page that has template lines."""
    with_host_df = pages.withColumns(
        {"host": F.lower(_url_part(1)), "path": _url_part(2)}
    ).where("host != ''")
    hashed_df = with_host_df.select(
        "page",
        "host",
        "path",
        make_text_udf(_hash_page_lines, "lines array<long>")("html").alias("read"),
    )
    fingerprint_expr = "unhex(md5(concat(host, string(read.lines)))) AS outline"
    fingerprints_df = checkpoint_to_parquet(
        hashed_df.where("size(read.lines) > 0").selectExpr(
            "page", "host", "path", "read.*", fingerprint_expr
        )
    )
    deduplicated_df = first_per_key(fingerprints_df.drop("page"), ["outline"], "path")
    ranked_df = with_row_number(
        deduplicated_df, ["host"], ["path", "outline"], "position"
    )
    # Replicate pages near a chunk boundary to the adjacent chunk, where they serve as reference pages.
    chunks_expr = f"sequence((position - {_MAX_REFERENCE_PAGES}) DIV {chunk_pages}, (position + {_MAX_REFERENCE_PAGES}) DIV {chunk_pages})"
    chunked_df = ranked_df.selectExpr("*", f"explode({chunks_expr}) AS chunk")
    chunked_df = chunked_df.selectExpr(
        "*", f"chunk = position DIV {chunk_pages} AS is_home"
    )
    template_lines_df = map_sorted_groups(
        chunked_df,
        ["host", "chunk"],
        ["position"],
        _diff_pages,
        "outline binary, shared array<int>",
    )
    return (
        fingerprints_df.select("page", "outline")
        .distinct()
        .join(template_lines_df, "outline")
        .drop("outline")
    )


def _url_part(group_index: int) -> Column:
    return F.regexp_extract("url", _URL_PATTERN, group_index)


def _hash_page_lines(htmls: pa.Array) -> dict:
    def hash_line(line: Line) -> int:
        return xxhash.xxh64_intdigest(f"{line.tag} {line.text}".encode()) >> 1

    return {
        "lines": [
            list(map(hash_line, extract_page_lines(html))) for html in htmls.to_pylist()
        ]
    }


def _remove_template_lines(htmls: pa.Array, shared: pa.Array) -> dict:
    def strip_template(html: str | None, template_indices: set[int]) -> str:
        return "\n".join(
            line.text
            for i, line in enumerate(extract_page_lines(html))
            if line.is_prose or i not in template_indices
        )

    pages = zip(htmls.to_pylist(), shared.to_pylist())
    return {
        "text": [strip_template(html, set(indices or ())) for html, indices in pages]
    }


def _diff_pages(rows: pa.Table, group: np.ndarray) -> pa.Table:
    results = []
    for start, end in zip(*group_bounds(group)):
        chunk = [
            _PageFingerprint(**row)
            for row in rows[start:end].select(_PageFingerprint._fields).to_pylist()
        ]
        for i, page in enumerate(chunk):
            if page.is_home:
                alignments = list(
                    _iter_alignments(
                        page,
                        chunk[
                            max(i - _MAX_REFERENCE_PAGES, 0) : i
                            + _MAX_REFERENCE_PAGES
                            + 1
                        ],
                    )
                )
                if alignments and (shared := set.intersection(*alignments)):
                    results.append({"outline": page.outline, "shared": sorted(shared)})
    return pa.Table.from_pylist(
        results, pa.schema({"outline": pa.binary(), "shared": pa.list_(pa.int32())})
    )


def _iter_alignments(
    page: _PageFingerprint, neighbors: list[_PageFingerprint]
) -> Iterator[set[int]]:
    """Yield the indices of the lines that ``page`` shares with each reference page.

    A neighbor that contains all of the page's lines is treated as a longer version of it and skipped.
    """

    def distance(other: _PageFingerprint) -> tuple[int, int]:
        return -len(os.path.commonprefix([page.path, other.path])), abs(
            other.position - page.position
        )

    candidates = [
        other for other in neighbors if not set(page.lines).issubset(other.lines)
    ]
    for reference_page in sorted(candidates, key=distance)[:_MAX_REFERENCE_PAGES]:
        yield set(longest_common_subsequence(page.lines, reference_page.lines))
