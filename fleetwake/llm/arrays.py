"""Text processing on flat NumPy arrays, so a task can process a whole batch with a few vectorized operations."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each row by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must have one element per value."""
        totals = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(terms, self.offsets[nonempty_rows])
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class Words(NamedTuple):
    """Word hashes and byte offsets for a batch of texts.

    ``starts`` and ``ends`` index into ``folded``, the normalized bytes in which spaces are the only separators.
    """

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    folded: Ragged


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes to keep intermediate arrays small."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses Python workers, which would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def encode_utf8(texts: pa.Array, suffix: bytes = b"") -> Ragged:
    """Return the UTF-8 bytes of each text with ``suffix`` appended. Nulls are treated as empty strings."""
    dtype = pa.large_binary()
    encoded = pc.binary_join_element_wise(
        texts.cast(dtype).fill_null(b""),
        pa.scalar(suffix, dtype),
        pa.scalar(b"", dtype),
    )
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1)
    return Ragged(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunks)
    chunk_idx = concat_ranges(1, extra_chunks)
    chunks = (
        uint64_view[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * chunk_idx, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_idx.astype(np.uint64) * _GOLDEN),
        np.cumsum(extra_chunks) - extra_chunks,
    )
    return hashes


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps each separator byte to a space."""
    separators = bytes(separators)
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> Words:
    """Split each text into words and hash them."""
    raw = encode_utf8(texts, b" ")
    data = np.frombuffer(raw.values.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    hashes = Ragged(
        span_hashes(data, starts, ends - starts), np.searchsorted(starts, raw.offsets)
    )
    return Words(hashes, starts, ends, Ragged(data, raw.offsets))


def iter_ngram_hashes(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size up to ``max_size`` with the hashes of the n-grams starting at each word.

    N-grams cross row boundaries, and each yielded array is overwritten by the next iteration.
    """
    ngram_hashes = np.zeros_like(hashes)
    for size in range(1, min(max_size, len(hashes)) + 1):
        ngram_hashes = ngram_hashes[: len(hashes) - size + 1]
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[size - 1 :]
        yield size, ngram_hashes


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Hash every shingle of ``size`` consecutive words in each row. Shorter non-empty rows produce one shingle."""
    lengths = words.lengths
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    shingles = Ragged.of_lengths(np.empty(counts.sum(), np.uint64), counts)
    for width, ngram_hashes in iter_ngram_hashes(words.values, size):
        rows = np.flatnonzero(np.minimum(lengths, size) == width)
        shingles.values[concat_ranges(shingles.offsets[rows], counts[rows])] = (
            ngram_hashes[concat_ranges(words.offsets[rows], counts[rows])]
        )
    return shingles


def pack_ngrams(symbols: Ragged, size: int) -> Ragged:
    """Bit-pack each symbol and the preceding ``size - 1`` symbols into a uint64.

    The current symbol occupies the low bits. Each row is left-padded with zeros.
    """
    width = symbols.values.itemsize
    padded = np.zeros(len(symbols.values) + 8 // width, f">u{width}")
    padded[8 // width - 1 : -1] = symbols.values
    ngrams = np.ndarray(len(symbols.values), ">u8", padded, strides=(width,)).astype(
        np.uint64
    )
    ngrams &= _LOW_BYTE_MASKS[size * width]
    for prefix_len in range(1, size):
        ngrams[
            symbols.offsets[:-1][symbols.lengths >= prefix_len] + prefix_len - 1
        ] &= _LOW_BYTE_MASKS[prefix_len * width]
    return Ragged(ngrams, symbols.offsets)
