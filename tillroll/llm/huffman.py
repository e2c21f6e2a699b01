"""Length-limited canonical Huffman coding, vectorized over batches of sequences."""

from functools import cached_property

import numpy as np

from tillroll.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

CHECKPOINT_EVERY = 256
# A code must fit in 32 bits together with up to seven bits of the preceding code.
MAX_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits`. Unused symbols get length 0.

    Uses the package-merge algorithm from Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes" (1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], packages])
        sort_order = np.argsort(weights, kind="stable")
        levels.append(sort_order < len(used_symbols))
        packages = (
            weights[sort_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


def checkpoint_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of checkpoints for each sequence size."""
    return -(-sizes // CHECKPOINT_EVERY)


class HuffmanCode:
    """Canonical Huffman code for the given code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[
            np.argsort(lengths[used_symbols], kind="stable")
        ].astype(np.int32)
        padding_bits = self._width - lengths[self._symbols].astype(np.int64)
        self._slots = 1 << padding_bits
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._symbols] = (
            lengths_to_offsets(self._slots)[:-1] >> padding_bits
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a batch of sequences and return the bytes, byte offsets and checkpoints.

        Each sequence is byte-aligned. Its checkpoints are the bit offsets of every
        `CHECKPOINT_EVERY`-th symbol, relative to the start of the sequence.
        """
        lengths = self.lengths[symbols]
        sizes = np.diff(offsets)
        bit_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        starts = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], sizes
        )
        # Codes starting in the same 32-bit word are summed in 64 bits and may spill into the next.
        shifted = self._codes[symbols] << (64 - (starts & 31) - lengths).astype(
            np.uint64
        )
        group_starts = run_offsets(starts >> 5)[:-1]
        sums = np.add.reduceat(shifted, group_starts)
        word_indices = starts[group_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = sums >> 32
        words[word_indices + 1] |= sums.astype(np.uint32)
        sequence_indices, symbol_offsets = _marks(sizes)
        checkpoints = (
            bit_offsets[offsets[sequence_indices] + symbol_offsets]
            - bit_offsets[offsets[sequence_indices]]
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode sequences of the given `sizes`. `checkpoints` are bit offsets from `data[0]`.

        Decoding runs from all checkpoints in parallel, with one table lookup per symbol.
        """
        symbol_table, length_table = self._tables
        sequence_indices, symbol_offsets = _marks(sizes)
        block_sizes = np.minimum(
            sizes[sequence_indices] - symbol_offsets, CHECKPOINT_EVERY
        )
        padded = np.pad(data, (0, 4 * CHECKPOINT_EVERY))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        decoded = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.int32)
        bit_offsets = checkpoints.astype(np.int64)
        mask = 2**self._width - 1
        for row in decoded:
            lookahead = (
                windows[bit_offsets >> 3] >> (32 - self._width - (bit_offsets & 7))
            ) & mask
            symbol_table.take(lookahead, out=row)
            bit_offsets += length_table[lookahead]
        return decoded.T[np.arange(len(decoded)) < block_sizes[:, None]]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each lookahead bit pattern to its first symbol and code length."""
        symbols = np.repeat(self._symbols, self._slots)
        pad_width = (0, 2**self._width - len(symbols))
        return np.pad(symbols, pad_width), np.pad(self.lengths[symbols], pad_width)


def _marks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each checkpoint's sequence index and its symbol offset within that sequence."""
    counts = checkpoint_counts(sizes)
    return (
        offsets_to_row_indices(lengths_to_offsets(counts)),
        concat_ranges(np.zeros_like(counts), counts) * CHECKPOINT_EVERY,
    )
