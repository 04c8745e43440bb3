"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fleetwake.llm.arrays import Ragged, mix64, pack_ngrams

MAX_ORDER = 4

# Hashes in ascending order and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]
# One entry per order, starting with unigrams: discounted n-gram probabilities and per-context backoff weights.
Model = list[tuple[HashArray, HashArray]]

_SYMBOL_BITS = 16
_SURROGATES = range(0xD800, 0xE000)


def build_symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol: the lowercase code point for letters, and 0 otherwise.

    Letters outside the Basic Multilingual Plane share the surrogate range, which contains no letters of its own.
    """
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )
    lower = np.array([ord(chr(letter).lower()[0]) for letter in letters.tolist()])
    symbols = np.zeros(sys.maxunicode + 1, np.uint16)
    symbols[letters] = np.where(
        lower < 2**_SYMBOL_BITS, lower, _SURROGATES.start + lower % len(_SURROGATES)
    )
    return symbols


def character_grams(texts: pa.Array, symbol_of: np.ndarray, order: int) -> Ragged:
    """Return the n-grams ending at each letter and end-of-word boundary. Texts without letters produce none."""
    padded_texts = [
        (text or b"").decode(errors="replace") + " "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    symbols = symbol_of.take(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    )
    is_letter = symbols != 0
    sequences = Ragged.of_lengths(
        symbols, np.array([len(text) for text in padded_texts])
    )
    return pack_ngrams(sequences.where(is_letter | np.roll(is_letter, 1)), order)


def estimate_model(ngrams: np.ndarray, counts: np.ndarray, order: int) -> Model:
    """Estimate a model from highest-order n-gram counts.

    Lower orders use continuation counts (the number of distinct left extensions).
    """
    model = []
    for n in range(order, 0, -1):
        ngrams, ngram_indices = np.unique(
            _ngram_suffixes(ngrams, n), return_inverse=True
        )
        counts = np.bincount(ngram_indices, counts if n == order else None)
        n_singletons = np.count_nonzero(counts == 1)
        n_doubletons = np.count_nonzero(counts == 2)
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        contexts, context_indices = np.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        discounted_probs = _build_hash_array(
            ngrams, (counts - discount) / totals[context_indices]
        )
        model.append(
            (
                discounted_probs,
                _build_hash_array(
                    contexts, discount * np.bincount(context_indices) / totals
                ),
            )
        )
    return model[::-1]


def cross_entropies(ngrams: Ragged, models: Sequence[Model]) -> np.ndarray:
    """Return each row's cross-entropy (bits per symbol) under each model, looking up each distinct n-gram once."""
    encoded = pa.array(ngrams.values).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    queries = []
    for n in range(1, len(models[0]) + 1):
        suffixes = _ngram_suffixes(distinct_ngrams, n)
        queries.append(
            [
                np.unique(mix64(keys), return_inverse=True)
                for keys in (suffixes, suffixes >> _SYMBOL_BITS)
            ]
        )
    total_bits = []
    for model in models:
        prob = 2.0**-_SYMBOL_BITS
        for (discounted_probs, backoffs), (ngram, context) in zip(model, queries):
            prob = (
                _look_up(discounted_probs, *ngram, absent=0.0)
                + _look_up(backoffs, *context, absent=1.0) * prob
            )
        total_bits.append(ngrams.sums((-np.log2(prob)).take(indices)))
    return np.stack(total_bits, axis=1) / np.maximum(ngrams.lengths, 1)[:, None]


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_SYMBOL_BITS * length) - 1)


def _build_hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    hashes = mix64(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order]


def _look_up(
    table: HashArray,
    query_hashes: np.ndarray,
    inverse_indices: np.ndarray,
    absent: float,
) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(inverse_indices), absent)
    positions = np.searchsorted(hashes, query_hashes).clip(max=len(hashes) - 1)
    return np.where(hashes[positions] == query_hashes, values[positions], absent)[
        inverse_indices
    ]
