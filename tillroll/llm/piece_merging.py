"""BPE merging of adjacent symbols, prioritized by SentencePiece vocabulary scores."""

import heapq
from collections.abc import Mapping

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, find_sorted, concat_ranges

UNICODE_SIZE = 0x110000

_NO_MERGE = 2**30
_LONG_WORD = 64
_BIGRAM_SLOTS = 2**22


class MergeRules:
    """BPE merge table that maps symbol pairs to pieces, built from piece ids and scores.

    A symbol is either a piece id or, for an out-of-vocabulary character, `id_limit` plus its code
    point.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], id_limit: int):
        self._symbol_of = np.arange(id_limit, id_limit + UNICODE_SIZE, dtype=np.int32)
        symbols = {char: id_limit + ord(char) for piece in pieces for char in piece}
        symbols |= {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._symbol_of[ord(text)] = symbol
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        score_ranks = {score: rank for rank, score in enumerate(scores)}
        self._rules: dict[int, tuple[int, int]] = {}
        self._bridged = np.zeros(_BIGRAM_SLOTS, bool)
        for piece, (piece_id, score) in pieces.items():
            for split_pos in range(1, len(piece)):
                left, right = piece[:split_pos], piece[split_pos:]
                self._bridged[_bigram_slot(ord(left[-1]), ord(right[0]))] = True
                if left in symbols and right in symbols:
                    self._rules[_pack_pair(symbols[left], symbols[right])] = (
                        score_ranks[score],
                        piece_id,
                    )
        table = sorted((pair, *rule) for pair, rule in self._rules.items())
        self._pairs, self._ranks, self._results = (
            np.array(table, np.int64).reshape(-1, 3).T.copy()
        )

    def word_bounds(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word offsets, splitting texts where no piece can span two adjacent code points."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._bridged.take(
            _bigram_slot(code_points[:-1], code_points[1:])
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def merge(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word until no rule applies, and return the symbols and per-word offsets.

        Within a word, the highest-scoring adjacent pair is merged first. Ties go to the leftmost
        pair.
        """
        symbols = self._symbol_of[code_points].astype(np.int64)
        sizes = np.diff(offsets)
        short_idx = np.flatnonzero(sizes <= _LONG_WORD)
        long_idx = np.flatnonzero(sizes > _LONG_WORD)
        merged_short, sizes[short_idx] = self._merge_in_step(
            symbols[concat_ranges(offsets[short_idx], sizes[short_idx])],
            sizes[short_idx],
        )
        merged_long = [
            self._merge_by_heap(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in long_idx
        ]
        sizes[long_idx] = [len(word) for word in merged_long]
        offsets, order = lengths_to_offsets(sizes), np.concatenate(
            [short_idx, long_idx]
        )
        symbols[concat_ranges(offsets[order], sizes[order])] = np.concatenate(
            [merged_short, *merged_long]
        )
        return symbols[: offsets[-1]], offsets

    def _merge_in_step(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair of every word in each vectorized pass, until no merges remain."""
        # Insert an unmergeable sentinel (-1) before each word and after the last one.
        symbols = np.insert(symbols, lengths_to_offsets(sizes), -1)
        ranks = np.full(len(symbols), _NO_MERGE)
        merged_ids = np.zeros_like(symbols)
        changed = np.arange(len(symbols) - 1)
        while len(changed):
            found, rule_idx = find_sorted(
                self._pairs, _pack_pair(symbols[changed], symbols[changed + 1])
            )
            ranks[changed] = _NO_MERGE
            ranks[changed[found]] = self._ranks[rule_idx]
            merged_ids[changed[found]] = self._results[rule_idx]
            priorities = ranks << 32 | np.arange(len(ranks))
            best = np.minimum.reduceat(priorities, np.flatnonzero(symbols < 0))
            merge_pos = best[best >> 32 < _NO_MERGE] & 0xFFFFFFFF
            symbols[merge_pos] = merged_ids[merge_pos]
            keep_idx = np.delete(np.arange(len(symbols)), merge_pos + 1)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            merged_ids = merged_ids[keep_idx]
            merge_pos -= np.arange(len(merge_pos))
            changed = np.concatenate([merge_pos - 1, merge_pos])
        return symbols[symbols >= 0], np.diff(np.flatnonzero(symbols < 0)) - 1

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        """Merge one long word using a priority queue, to avoid rescanning all pairs per merge."""
        symbols = [-1, *word, -1]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap = []

        def push_candidate(left: int) -> None:
            pair = _pack_pair(symbols[left], symbols[next_pos[left]])
            if pair in self._rules:
                heapq.heappush(heap, (self._rules[pair][0], left, pair))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if pair == _pack_pair(symbols[left], symbols[right]):
                symbols[left], symbols[right] = self._rules[pair][1], -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]


def _pack_pair(left, right):
    return left << 32 | right


def _bigram_slot(left, right):
    """Hash two adjacent code points to a slot. Collisions are safe: they only make words longer."""
    return (left * 40_503 + right) & (_BIGRAM_SLOTS - 1)
