"""Exact Jaccard self-join of token sets using prefix, length, positional and suffix filters.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).

A naive join on prefix tokens emits one row per shared token for every pair in a large cluster of
near-duplicates. Instead, sets are partitioned into blocks of bounded size, and the prefix join only
determines which blocks each set must probe. Within a block, probe-side sets ("visitors") are
filtered and verified against build-side sets ("residents"). Matching pairs are reduced to counts
and a small set of edges with the same connected components. The core of a near-duplicate cluster
gets dedicated blocks, which are probed only by sets outside that core.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    lengths_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    sorted_distinct,
)
from tillroll.llm.columns import BROADCAST_BYTES
from tillroll.llm.cores import core_links, find_cores, token_hashes
from tillroll.llm.shingles import SET_KEY
from tillroll.operators.joins import broadcast_if_small
from tillroll.scratch import borrowed_table, materialize
from tillroll.session import shuffle_partitions

BLOCK_TOKENS = 250_000

# Fixed cost added to each set's token count, which bounds the number of sets per block.
_SET_OVERHEAD = 250
_SUFFIX_PARTS = 8
# Above this many index hits, verifying a probe set directly is faster than filtering its pairs.
_MAX_FILTERED_HITS = 64
# Tokens in more than 1 in N build sets are dense; their overlap is counted by a matrix product.
_DENSE_ONE_IN = 16
_MAX_CELLS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, evaluated with integer arithmetic on arrays or Spark columns."""

    ratio: Fraction

    def within_reach(self, overlap, size):
        """Check whether a set sharing `overlap` tokens could meet the threshold with any set."""
        return overlap * self.ratio.denominator >= size * self.ratio.numerator

    def is_met(self, overlap, size, other_size):
        """Check whether two sets sharing `overlap` tokens meet the threshold."""
        return self.within_reach(overlap, size + other_size - overlap)


def link_sets(
    sets: DataFrame,
    threshold: JaccardThreshold,
    block_tokens: int = BLOCK_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Return a materialized table of `node`, `partner` and `links` summarizing all similar pairs.

    `sets` must have the columns `node`, `fingerprint`, `size`, `copies` and sorted `tokens`. Tokens
    unique to one set are counted in `size` but omitted from `tokens`, where they would sort first.

    Rows with a non-null `partner` are edges with the same connected components as the full
    similarity graph. A node's `links` sum to the total `copies` of all sets similar to it. If
    `count_links` is false, large clusters need fewer comparisons, and that sum only indicates
    whether any similar set exists.
    """
    n_shared = F.size("tokens").cast("long")
    # Anchor on common tokens only. Rare ones, such as an edit shared by a few copies, would
    # scatter a cluster across many blocks.
    min_overlap = ceil(
        col("size") * threshold.ratio.numerator / threshold.ratio.denominator
    )
    anchor = array_min(
        token_hashes(
            F.slice("tokens", -min_overlap.cast("int"), min_overlap.cast("int"))
        )
    )
    candidates = sets.filter(threshold.within_reach(n_shared, col("size"))).withColumns(
        {"anchor": anchor, "load": n_shared + _SET_OVERHEAD}
    )
    node_type = sets.schema["node"].dataType.simpleString()
    with borrowed_table(candidates) as materialized:
        cores = find_cores(
            materialized, threshold.ratio, block_tokens, all_linked=count_links
        )
        build_df = _assign_blocks(materialized, cores, block_tokens)
        probe_df = build_df.drop("block").join(
            _find_candidate_blocks(build_df, threshold), SET_KEY
        )
        verified_links = (
            build_df.withColumn("is_visitor", lit(False))
            .unionByName(probe_df.withColumn("is_visitor", lit(True)))
            .drop("core")
            .repartition(shuffle_partitions(sets.sparkSession), "block")
            .sortWithinPartitions("block", "is_visitor", "node")
            .mapInArrow(
                lambda batches: _link_blocks(batches, threshold),
                f"node {node_type}, partner {node_type}, links bigint",
            )
        )
        return materialize(
            verified_links.unionByName(core_links(cores)), replacing=cores
        )


def _assign_blocks(sets: DataFrame, cores: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each set to a `block` by its `anchor`, salting skewed anchors across several blocks.

    The anchor is the blocking key: the minimum hash of a set's k most frequent tokens, where k is
    the minimum overlap required for a match. Core members are keyed by `core` instead and assigned
    to blocks with negative ids.
    """
    n_blocks = (sets.agg(F.sum("load")).first()[0] or 0) // block_tokens + 1
    core_members = broadcast_if_small(cores.select(*SET_KEY, "core"), BROADCAST_BYTES)
    sets = sets.join(core_members, SET_KEY, "left").withColumn(
        "anchor", coalesce("core", "anchor")
    )
    skewed_anchors = (
        sets.groupBy("anchor")
        .agg(ceil(F.sum("load") / block_tokens).alias("spread"))
        .filter(col("spread") > 1)
    )
    anchor = col("anchor")
    salt = coalesce(pmod("fingerprint", "spread"), lit(0))
    core_block = xxhash64(anchor, salt).bitwiseOR(-(2**63))
    return (
        sets.join(broadcast_if_small(skewed_anchors, BROADCAST_BYTES), "anchor", "left")
        .withColumn(
            "block", when(anchor < 0, core_block).otherwise((anchor + salt) % n_blocks)
        )
        .drop("anchor", "load", "spread")
    )


def _find_candidate_blocks(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find the blocks outside each set's core that may contain a match of equal or smaller size.

    Each core is indexed under a single `home` key, however many blocks it spans.
    """
    size = col("size")
    remaining = col("left")
    min_size = col("smallest")
    sets = sets.withColumns(
        {"home": coalesce("core", "block"), "shared": F.size("tokens").cast("long")}
    )
    postings = sets.select(
        *SET_KEY, "core", "home", "shared", posexplode("tokens").alias("place", "token")
    ).withColumn("left", col("shared") - col("place"))
    prefix_index = (
        postings.filter(threshold.is_met(remaining, size, size))
        .groupBy("token", "home")
        .agg(F.min(size).alias("smallest"), F.max(remaining).alias("most_left"))
    )
    core_blocks = sets.dropna(subset="core").select("home", "block").distinct()
    return (
        postings.filter(threshold.within_reach(remaining, size))
        .drop("home")
        .join(prefix_index, "token")
        .filter(~col("home").eqNullSafe(col("core")))
        .filter((min_size <= size) & threshold.within_reach(col("most_left"), size))
        .filter(threshold.is_met(least(remaining, "most_left"), size, min_size))
        .select(*SET_KEY, "home")
        .distinct()
        .join(broadcast_if_small(core_blocks, BROADCAST_BYTES), "home", "left")
        .select(*SET_KEY, coalesce("block", "home").alias("block"))
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Join one block at a time, indexing its build side in memory and streaming its probe side."""

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            blocks, is_probe = batch["block"].to_numpy(), batch["is_visitor"].to_numpy(
                False
            )
            offsets = run_offsets(blocks, is_probe)
            yield from (
                (blocks[a], is_probe[a], batch[a:b])
                for a, b in zip(offsets, offsets[1:])
            )

    for _, block_runs in groupby(iter_runs(), itemgetter(0)):
        for is_probe_side, runs in groupby(block_runs, itemgetter(1)):
            if is_probe_side:
                for _, _, rows in runs:
                    yield from map(index.receive, index.parties(rows))
            else:
                index = _BlockIndex(
                    pa.concat_batches([rows for _, _, rows in runs]), threshold
                )
        yield index.resident_links()


class _SetBatch:
    """A batch of sets with their tokens flattened into one array.

    For each token, `owners` is the row index of its set and `left` is the number of tokens
    remaining in that set, including the token itself.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.nodes = rows["node"]
        self.fingerprints, self.sizes, self.copies = _set_metadata_arrays(rows)
        self.tokens, self.bounds = flatten_list_array(rows["tokens"])
        self.owners = offsets_to_row_indices(self.bounds)
        self.left = self.bounds[1:][self.owners] - np.arange(len(self.tokens))

    def __len__(self) -> int:
        return len(self.nodes)


class _BlockIndex:
    """A block's build side, indexed by prefix tokens for filtering and all tokens for verifying."""

    def __init__(self, rows: pa.RecordBatch, threshold: JaccardThreshold):
        self._threshold = threshold
        self._residents = build = _SetBatch(rows)
        tokens, row_idx = build.tokens, build.owners
        self._vocabulary, ranks, token_freqs = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._keys = row_idx << 32 | ranks
        sizes = build.sizes[row_idx]
        prefix_pos = np.flatnonzero(threshold.is_met(build.left, sizes, sizes))
        self._index = prefix_pos[np.argsort(tokens[prefix_pos])]
        self._index_tokens = tokens[self._index]

        self._is_dense = token_freqs * _DENSE_ONE_IN > len(build)
        self._columns = lengths_to_offsets(self._is_dense)
        self._matrix = self._dense_rows(row_idx, ranks, len(build))
        self._holders = np.sort(ranks << 32 | row_idx) & (2**32 - 1)
        self._holder_bounds = lengths_to_offsets(token_freqs)
        self._roots = np.arange(len(build))
        self._links = np.zeros(len(build), np.int64)

    def parties(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split a probe batch into slices that `receive` can process in bounded memory."""
        n_build, n_columns = self._matrix.shape
        lengths = batch["tokens"].value_lengths().to_numpy().astype(np.int64)
        cell_counts = lengths * (n_build // _DENSE_ONE_IN + 1) + n_columns + n_build
        return (
            batch[chunk] for chunk in slice_by_size(cell_counts, _MAX_CELLS_PER_BATCH)
        )

    def receive(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Emit an edge from each probe set to the root of every connected component it matches."""
        probe, build = _SetBatch(batch), self._residents
        is_similar = self._similar(probe)
        edges = []
        for row in np.flatnonzero(is_similar.any(axis=1)):
            matches = np.flatnonzero(is_similar[row])
            self._links[matches] += probe.copies[row]
            roots = self._roots[matches]
            min_root = roots.min()
            edges.append((row, min_root, build.copies[matches].sum()))
            if len(other_roots := roots[roots != min_root]):
                edges.extend((row, root, 0) for root in sorted_distinct(other_roots))
                self._roots[np.isin(self._roots, other_roots)] = min_root
        rows, roots, links = np.array(edges, np.int64).reshape(-1, 3).T
        endpoints = {"node": probe.nodes.take(rows), "partner": build.nodes.take(roots)}
        return pa.record_batch(endpoints | {"links": links})

    def resident_links(self) -> pa.RecordBatch:
        """Return the link count accumulated so far for each matched build set."""
        nodes = self._residents.nodes
        null_partners = pa.nulls(len(nodes), nodes.type)
        rows = pa.record_batch(
            {"node": nodes, "partner": null_partners, "links": self._links}
        )
        return rows.filter(self._links > 0)

    def _similar(self, probe: _SetBatch) -> np.ndarray:
        """Return a probe-by-build mask of the similar pairs in which the build set sorts first.

        Sets are ordered by size, then fingerprint, so each pair is verified only once: when the
        later set probes the block of the earlier one.
        """
        threshold = self._threshold
        build = self._residents
        probe_sizes = probe.sizes[:, None]
        build_sizes = build.sizes
        ranks = np.searchsorted(self._vocabulary, probe.tokens)
        is_earlier = build.fingerprints < probe.fingerprints[:, None]
        candidates = (build_sizes < probe_sizes) | (
            build_sizes == probe_sizes
        ) & is_earlier
        candidates &= threshold.within_reach(build_sizes, probe_sizes)
        candidates = self._filtered(probe, ranks, candidates)
        token_mask = self._vocabulary.take(ranks, mode="clip") == probe.tokens
        token_mask &= candidates.any(axis=1)[probe.owners]
        overlaps = self._overlaps(
            probe.owners[token_mask], ranks[token_mask], len(probe)
        )
        return candidates & threshold.is_met(overlaps, probe_sizes, build_sizes)

    def _filtered(
        self, probe: _SetBatch, ranks: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune a mask of candidate pairs with the prefix, positional and suffix filters."""
        threshold = self._threshold
        build = self._residents
        in_prefix = threshold.within_reach(probe.left, probe.sizes[probe.owners])
        prefix_pos = np.flatnonzero(in_prefix)
        starts = np.searchsorted(self._index_tokens, probe.tokens[prefix_pos], "left")
        hits = (
            np.searchsorted(self._index_tokens, probe.tokens[prefix_pos], "right")
            - starts
        )
        skip_filters = (
            np.bincount(probe.owners[prefix_pos], hits, len(probe)) > _MAX_FILTERED_HITS
        )
        hits[skip_filters[probe.owners[prefix_pos]]] = 0
        probe_pos, build_pos = (
            np.repeat(prefix_pos, hits),
            self._index[concat_ranges(starts, hits)],
        )
        pair_idx = probe.owners[probe_pos] * len(build) + build.owners[build_pos]
        pair_idx, first_hits = np.unique(pair_idx, return_index=True)
        first_hits = first_hits[candidates.ravel()[pair_idx]]
        probe_pos, build_pos = probe_pos[first_hits], build_pos[first_hits]

        def can_meet_threshold(max_overlap: np.ndarray) -> np.ndarray:
            probe_sizes = probe.sizes[probe.owners[probe_pos]]
            return threshold.is_met(
                max_overlap, probe_sizes, build.sizes[build.owners[build_pos]]
            )

        passed = can_meet_threshold(
            np.minimum(probe.left[probe_pos], build.left[build_pos])
        )
        probe_pos, build_pos = probe_pos[passed], build_pos[passed]
        passed = can_meet_threshold(
            self._suffix_bound(probe, ranks, probe_pos, build_pos)
        )
        candidates = candidates & skip_filters[:, None]
        candidates[probe.owners[probe_pos[passed]], build.owners[build_pos[passed]]] = (
            True
        )
        return candidates

    def _suffix_bound(
        self,
        probe: _SetBatch,
        ranks: np.ndarray,
        probe_pos: np.ndarray,
        build_pos: np.ndarray,
    ) -> np.ndarray:
        """Compute an upper bound on each pair's overlap for the suffix filter.

        Both sets are split at the same pivot tokens, starting from their first shared token. The
        overlap between two pivots is at most the length of the shorter segment.
        """
        remaining = probe.left[probe_pos, None]
        build_rows = self._residents.owners[build_pos, None]
        pivots = np.arange(_SUFFIX_PARTS) * remaining // _SUFFIX_PARTS
        offsets = np.searchsorted(
            self._keys, build_rows << 32 | ranks[probe_pos[:, None] + pivots]
        )
        build_lengths = np.diff(offsets, append=self._residents.bounds[build_rows + 1])
        return np.minimum(np.diff(pivots, append=remaining), build_lengths).sum(axis=1)

    def _overlaps(
        self, row_idx: np.ndarray, ranks: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Count the tokens that each of `n_rows` probe sets shares with each build set."""
        shape = (n_rows, len(self._residents))
        is_sparse = ~self._is_dense[ranks]
        starts = self._holder_bounds[ranks[is_sparse]]
        lengths = self._holder_bounds[ranks[is_sparse] + 1] - starts
        pair_idx = np.repeat(row_idx[is_sparse] * shape[1], lengths)
        pair_idx += self._holders[concat_ranges(starts, lengths)]
        dense = self._dense_rows(row_idx, ranks, n_rows) @ self._matrix.T
        return np.bincount(pair_idx, minlength=dense.size).reshape(
            shape
        ) + dense.astype(np.int64)

    def _dense_rows(
        self, row_idx: np.ndarray, ranks: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Multi-hot encode each set's dense tokens, in a float dtype wide enough for exact sums."""
        n_columns = self._columns[-1]
        is_dense = self._is_dense[ranks]
        matrix = np.zeros(
            (n_rows, n_columns), np.float32 if n_columns <= 2**24 else np.float64
        )
        matrix[row_idx[is_dense], self._columns[ranks[is_dense]]] = 1
        return matrix


def _set_metadata_arrays(sets: pa.RecordBatch) -> list[np.ndarray]:
    return [sets[name].to_numpy() for name in (*SET_KEY, "copies")]
