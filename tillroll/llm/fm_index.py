"""An FM-index over one shard of word IDs, with vectorized batch search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), with the
level-wise wavelet tree layout from Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, run_offsets


class FMIndex:
    """Phrase index over a sequence whose symbols must be between 1 and `len(symbols) + 1`.

    Stores the Burrows-Wheeler transform and every `sample_every`-th suffix position.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_every == 0
        self._size = len(terminated)
        self._transform = _WaveletTree(terminated[suffixes - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix row and match count of each `symbols[start:start + length]`."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        n_matched = 0
        while len(
            active := active[
                (low[active] < high[active]) & (lengths[active] > n_matched)
            ]
        ):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            low[active], high[active] = self._transform.step_back(
                np.stack([low[active], high[active]]), symbol
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.step_back(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        rank[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length *= 2
    return order


class _RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class _WaveletTree:
    """Wavelet matrix with one rank bit vector per symbol bit.

    Levels partition by the least significant bit first, so the symbols end up sorted. Traversing
    the levels from a position therefore gives its rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to `rows` for `symbols`, defaulting to each row's own symbol."""
        for level, bits in enumerate(self._levels):
            is_one = bits.get(rows) if symbols is None else (symbols >> level) & 1
            ones = bits.rank(rows)
            rows = np.where(is_one, bits.zeros + ones, rows - ones)
        return rows
