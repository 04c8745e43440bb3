"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for g more tokens. Each piece is placed to minimize the sum of
N(g)^2, which favours exact fits and otherwise keeps a variety of gap sizes available. Since all pieces are known
up front, they are packed longest first, and a new sequence is opened only when a piece fits no open sequence.
Pieces are partitioned into shards of bounded size and packed by length, without shuffling their token IDs.
"""

import os
import zlib
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import Ragged, concat_ranges
from fleetwake.llm.frames import BATCH_BYTES, make_text_udf
from fleetwake.llm.tokenizing import Encoder
from fleetwake.operators.groups import extend_schema
from fleetwake.workspace import checkpoint_to_parquet

PIECES_PER_SHARD = 50_000

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def default_tokenizer_file() -> Path:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
    with_ids: bool = False,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, plus ``ids``
    if ``with_ids`` is set.

    ``eos_token_id`` is appended to every document, so a null or empty text produces one token. Only documents longer
    than ``capacity`` are split: the first piece may be shorter, and the rest are full length. ``ids_crc32`` is the
    checksum of the token IDs as little-endian 32-bit integers. Pieces of equal length are packed in document order.
    Duplicate rows are packed once per occurrence, and a null ``doc_id`` is preserved. Empty input returns no
    rows, and other columns are ignored regardless of their names.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    chunker = _DocumentChunker(
        docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        capacity,
        eos_token_id,
        with_ids,
    )
    schema = "pieces array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"
    chunked = docs.select(
        "doc_id", make_text_udf(chunker, schema, BATCH_BYTES)("text").alias("cut")
    )
    pieces = chunked.select(
        "doc_id", F.posexplode("cut.pieces").alias("piece", "part")
    ).select("doc_id", "piece", "part.*")
    pieces = checkpoint_to_parquet(
        pieces.withColumn("row", F.monotonically_increasing_id())
    )
    num_shards = pieces.count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        local_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        sequence_ids = pa.array(local_ids * num_shards + shard["shard"][0].as_py())
        return shard.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    sharded = _assign_shards(pieces.drop("ids"), num_shards, 2 * shard_pieces)
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    packed = by_shard.applyInArrow(
        pack_shard, extend_schema(sharded, "sequence_id long, offset long")
    )
    if with_ids:
        packed = packed.join(pieces.select("row", "ids"), "row")
    return packed.drop("row", "shard")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build training rows (``sequence_id, ids, doc_ids, offsets``) from pieces packed using ``with_ids=True``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset. Ties are broken by best fit."""
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity, np.int64)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for item, length in enumerate(lengths):
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            cost_deltas = np.where(
                residual_gaps, 2 * gap_counts[residual_gaps] + 1, 0
            ) - (2 * gap_counts[residual_gaps + length] - 1)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            bin_id = open_bins[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - gap
        if gap > length:
            open_bins[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return bins, offsets


def _assign_shards(
    pieces: DataFrame, num_shards: int, max_shard_size: int
) -> DataFrame:
    """Add ``shard`` by hashing ``doc_id`` and ``piece``, which is independent of input partitioning.

    Falls back to hashing the row ID if null or duplicate document IDs skew a shard beyond ``max_shard_size``.
    """

    def shard_by(*key_cols: str) -> DataFrame:
        return pieces.withColumn(
            "shard", F.pmod(F.xxhash64(*key_cols), F.lit(num_shards)).cast("int")
        )

    sharded_by_id = shard_by("doc_id", "piece")
    oversized_shards = (
        sharded_by_id.groupBy("shard").count().where(F.col("count") > max_shard_size)
    )
    return (
        sharded_by_id
        if num_shards == 1 or oversized_shards.isEmpty()
        else shard_by("row")
    )


class _DocumentChunker:
    """Tokenizes texts on the executors and splits them into pieces of at most ``capacity`` tokens."""

    def __init__(
        self,
        tokenizer_json: Broadcast,
        capacity: int,
        eos_token_id: int,
        with_ids: bool,
    ):
        self._definition = tokenizer_json
        self._capacity = capacity
        self._end_id = eos_token_id
        self._with_ids = with_ids

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._definition.value)

    def __call__(self, texts: pa.Array) -> dict:
        return {
            "pieces": pa.concat_arrays(
                [self._pieces(ids) for ids in self._encoder.encode(texts)]
            )
        }

    def _pieces(self, tokens: Ragged) -> pa.ListArray:
        ids = np.insert(tokens.values, tokens.offsets[1:], self._end_id).astype("<u4")
        piece_counts = tokens.lengths // self._capacity + 1
        ends = (
            np.repeat(tokens.lengths % self._capacity + 1, piece_counts)
            + concat_ranges(0, piece_counts) * self._capacity
        )
        starts = np.maximum(ends - self._capacity, 0)
        pieces = Ragged.of_lengths(ids, ends - starts)
        columns = {
            "start": starts,
            "length": pieces.lengths,
            "ids_crc32": [
                zlib.crc32(pieces.row(piece)) for piece in range(len(starts))
            ],
            "ids": (
                pieces.to_lists()
                if self._with_ids
                else pa.nulls(len(starts), pa.list_(pa.int32()))
            ),
        }
        return Ragged.of_lengths(
            pa.StructArray.from_arrays(columns.values(), list(columns)), piece_counts
        ).to_lists()
