"""Split batches of texts into words so that expensive operations run once per distinct word."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)

WHITE_SPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ASCII_LOWER = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` contains `vocabulary[numbers[bounds[i]:bounds[i + 1]]]`.

    `starts` and `ends` are each word's byte offsets in the concatenated texts, where
    text `i` begins at `text_starts[i]`.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts into non-empty words on ASCII `separators`, optionally lowercasing A-Z."""
    data, text_starts = flat_bytes(texts)
    raw = data.tobytes()
    starts, ends = _word_spans(raw, text_starts, separators)
    word_bytes = np.frombuffer(
        raw.translate(_ASCII_LOWER if lower else None, separators), np.uint8
    )
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        ends,
        text_starts,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_words_in_texts(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint64 hash of each ASCII-lowercased word, and per-text offsets into the hashes.

    Words are read in place, eight bytes at a time, to avoid building a vocabulary.
    """
    data, text_starts = flat_bytes(texts)
    raw = data.tobytes()
    starts, ends = _word_spans(raw, text_starts, separators)
    chunks = np.ndarray(len(raw) + 1, "<u8", raw.lower() + bytes(8), strides=1)
    lengths = ends - starts
    hashes = _mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_tail)
    offsets = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
    tail = (
        chunks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    tail = _mix(_mix(tail) + offsets.view(np.uint64) * _GOLDEN_RATIO)
    hashes[long_idx] += np.add.reduceat(tail, lengths_to_offsets(n_tail)[:-1])
    hashes += lengths.view(np.uint64) * _GOLDEN_RATIO
    return hashes, np.searchsorted(starts, text_starts)


def _word_spans(
    raw: bytes, text_starts: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(
        raw.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues = np.zeros(len(raw) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_starts] = False
    return (
        np.flatnonzero(in_word & ~continues[:-1]),
        np.flatnonzero(in_word & ~continues[1:]) + 1,
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is bijective and has full avalanche."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class WordEncoder:
    """Encodes words as token ids, caching the results up to `memory_bytes`.

    `encode_fn` returns the flattened token ids and offsets for an array of uncached words.
    """

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        memory_bytes: int = 20 * 1024 * 1024,
    ):
        self._encode_new = encode_fn
        self._memory_bytes = memory_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, vocabulary: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `vocabulary[indices]` and the per-word offsets."""
        if (cache_bytes := self._words.nbytes + self._ids.nbytes) > self._memory_bytes:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = int(
                0.9 * len(self._words) * self._memory_bytes / cache_bytes
            )
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        hits = pc.index_in(self._words, vocabulary)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._learn(vocabulary.take(misses))
        data, offsets = flat_bytes(
            self._ids.take(cache_idx).cast(pa.large_binary()).take(indices)
        )
        return data.view(np.int32), offsets // 4

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = self._encode_new(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, binary_array(ids.astype(np.int32), offsets)]
        )
