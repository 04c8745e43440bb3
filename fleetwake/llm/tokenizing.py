"""Tokenization from a ``tokenizers`` definition, caching token ids per word to avoid re-encoding repeated words."""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetwake.llm.arrays import Ragged, release_memory, slices, encode_utf8

WORD_CACHE_BYTES = 2**20

_WORDS_PER_CALL = 256
_IS_BLANK, _IS_STOP, _IS_LETTER = (
    np.array([predicate(bytes([byte])) for byte in range(256)])
    for predicate in (bytes.isspace, b".,!?;:".__contains__, bytes.isalpha)
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE never merges a word with trailing whitespace or punctuation, so texts can be split at
    those boundaries. Token ids are cached across batches for the first ``cache_bytes`` of distinct words, which
    quickly cover all common words. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = WORD_CACHE_BYTES):
        self._by_word = _is_plain_byte_bpe(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = cache_bytes
        self._known_words = pa.array([], pa.string())
        self._known_ids = Ragged(np.empty(0, np.uint32), np.zeros(1, np.int64))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        release_memory()

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the token ids of each text in small batches. Null is treated as an empty string."""
        if not self._by_word:
            for batch in slices(texts):
                encodings = self._tokenizer.encode_batch(
                    texts[batch].fill_null("").to_pylist(), add_special_tokens=False
                )
                ids = np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
                yield Ragged.of_lengths(
                    ids, np.array([len(encoding) for encoding in encodings])
                )
            return
        words, batches = _dictionary_encode_words(texts, self._known_words)
        release_memory()
        ids_by_word = self._learn(words)
        for word_indices, text_offsets in batches:
            ids = ids_by_word.take(word_indices)
            yield Ragged(ids.values, ids.offsets[text_offsets])

    def _learn(self, words: pa.Array) -> Ragged:
        """Return each word's token ids and update the cache. ``words`` must start with the cached words."""
        cached = self._known_ids
        new = self._encode_words(words[len(self._known_words) :])
        ids = Ragged.of_lengths(
            np.append(cached.values, new.values), np.append(cached.lengths, new.lengths)
        )
        n_cached = np.searchsorted(
            encode_utf8(words).offsets[1:], self._remembered_bytes, "right"
        )
        self._known_words = words[:n_cached]
        self._known_ids = Ragged(
            ids.values[: ids.offsets[n_cached]], ids.offsets[: n_cached + 1]
        )
        return ids

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in batches. Tokens cover a word's bytes exactly, so their lengths give the word boundaries."""
        batches = (
            words[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        batch_ids = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), np.uint32)
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), encode_utf8(words).offsets, "right"
            ),
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and not config["model"]["continuing_subword_prefix"]
        and not config["model"]["end_of_word_suffix"]
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(map(_is_single_word_token, config["added_tokens"]))
    )


def _is_single_word_token(added_token: dict) -> bool:
    content = added_token["content"]
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        content.isascii()
        and not is_context_sensitive
        and len(_pretokenize(pa.array([content]))[0]) == 1
    )


def _dictionary_encode_words(
    texts: pa.Array, cached_words: pa.Array
) -> tuple[pa.Array, list[Ragged]]:
    """Return the word dictionary, with ``cached_words`` first, and batches of texts as dictionary indices."""
    words, text_offsets = zip(*(_pretokenize(texts[batch]) for batch in slices(texts)))
    # All chunks share one dictionary. Empty chunks are dropped, so a trailing sentinel guarantees at least one.
    encoded = (
        pa.chunked_array([cached_words, *words, pa.array([""])])
        .dictionary_encode()
        .chunks
    )
    word_indices = np.concatenate([chunk.indices for chunk in encoded])[
        len(cached_words) :
    ]
    word_indices = np.split(word_indices, np.cumsum(list(map(len, words))))
    return encoded[-1].dictionary, list(map(Ragged, word_indices, text_offsets))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Also return the index of each text's first word."""
    data, offsets = encode_utf8(texts)
    candidates = np.flatnonzero(data < ord("@"))
    current, prev1, prev2, prev3 = (
        data[np.maximum(candidates - lag, 0)] for lag in range(4)
    )
    # Non-ASCII whitespace has UTF-8 lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    may_follow_whitespace = (
        _IS_BLANK[prev1] | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (_IS_BLANK[current] & ~may_follow_whitespace) | (
        _IS_STOP[current] & _IS_LETTER[prev1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
