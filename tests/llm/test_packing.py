"""Check that sequence packing preserves every token, leaves little padding and follows the sum-of-squares heuristic."""

import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwake.llm.packing import (
    assemble_sequences,
    default_tokenizer_file,
    pack_documents,
    pack_sum_of_squares,
)
from fleetwake.llm.tokenizing import Encoder
from tests.comparing import group_records, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*"ab'st.,!1é \n\t\x1c\x85\xa0\u2003\u3000🛰", "  ", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = default_tokenizer_file().with_name(name).read_text()
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    actual = [
        ids
        for chunk in Encoder(tokenizer_json).encode(pa.array(texts))
        for ids in chunk.to_lists().to_pylist()
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("remembered_bytes", [0, 300, 2**20])
def test_caching_words_across_batches_preserves_token_ids(remembered_bytes):
    tokenizer_json = default_tokenizer_file().read_text()
    rng = random.Random(3)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(200)]
        for _ in range(4)
    ]
    encoder = Encoder(tokenizer_json, remembered_bytes)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in [[""], *batches, batches[0], ["", ""]]:
        actual = [
            ids
            for chunk in encoder.encode(pa.array(texts))
            for ids in chunk.to_lists().to_pylist()
        ]
        assert actual == [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_bin_assignment_minimizes_sum_of_squared_gap_counts(lengths):
    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, assigned_bin, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        costs = {
            bin_id: sum_squared_gap_counts(gaps | {bin_id: gap - length})
            for bin_id, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[assigned_bin] == min(costs.values())
            if costs
            else assigned_bin not in gaps
        )
        assert offset == 12 - gaps.get(assigned_bin, 12)
        gaps[assigned_bin] = 12 - offset - length


def test_documents_round_trip_through_densely_packed_sequences(awkward):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127))]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(400)]
    pieces_df = pack_documents(
        documents(awkward, texts), capacity=64, with_ids=True, shard_pieces=500
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in records(assemble_sequences(pieces_df))
    }
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    pieces_by_doc = group_records(
        sorted(records(pieces_df), key=lambda row: row.piece), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        ids = []
        for i, piece in enumerate(pieces_by_doc[doc_id]):
            packed_ids = sequences[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ]
            assert (piece.piece, piece.start) == (i, len(ids)) and (
                i == 0 or piece.length == 64
            )
            assert piece.ids_crc32 == zlib.crc32(
                struct.pack(f"<{len(packed_ids)}I", *packed_ids)
            )
            ids += packed_ids
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) > 0.99 * 64 * len(sequences)


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = records(
        pack_documents(documents(spark, ["a", "a", "b"], ids=[7, 7, None]))
    )
    assert [(row.doc_id, row.sequence_id, row.offset) for row in pieces] == [
        (7, 0, 0),
        (7, 0, 2),
        (None, 0, 4),
    ]


def test_skewed_doc_id_is_distributed_across_shards(spark):
    skewed_df = documents(spark, ["a"] * 400, ids=[None] * 400)
    pieces = records(pack_documents(skewed_df, shard_pieces=50))
    # All pieces would fit in a single sequence, so each sequence corresponds to one shard.
    shard_sizes = Counter(row.sequence_id for row in pieces)
    assert shard_sizes.total() == 400 and max(shard_sizes.values()) <= 100
