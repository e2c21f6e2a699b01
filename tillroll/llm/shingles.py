"""Word n-gram (shingle) sets for each text, with shingles ordered by corpus frequency.

A shingle is identified by a 64-bit hash, and a set by its `size` and a 64-bit `fingerprint`. Both
depend only on content, so a retried task produces the same rows regardless of input order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, inline, lit

from tillroll.llm.batches import (
    binary_array,
    lengths_to_offsets,
    find_sorted,
    flat_bytes,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    struct_array,
    text_slices,
    text_udf,
)
from tillroll.llm.words import WHITE_SPACE, hash_words_in_texts
from tillroll.session import shuffle_partitions

SET_KEY = ["fingerprint", "size"]
# A token packs a shingle's frequency class above this many hash bits, so rare tokens sort first.
HASH_BITS = 55

_SUMMARY_SCHEMA = (
    "fingerprint bigint, size bigint, n_low bigint, low binary, "
    "repeated array<struct<shingle: bigint, n: bigint>>"
)
_PACKED_BATCH_SCHEMA = "bucket int, heads binary, values binary"
_HEADER_DTYPE = np.dtype([("fingerprint", "<i8"), ("size", "<i4"), ("length", "<i4")])
_CLASSES_PER_DOUBLING = 6
_SHINGLES_PER_BUCKET = 3_000_000
_HOT_SHARE_OF_BUCKET = 0.02
_MAX_HOT_SHINGLES = 500_000
_MIN_REPEATS = 4
# Fraction of the hash space treated as low, as a multiple of (1 - similarity).
_LOW_HASH_FACTOR = Fraction(8, 5)
# Bytes of text hashed at a time, sized to keep the working arrays in the CPU cache.
_HASH_SLICE_BYTES = 256 * 1024


def set_summary(spark: SparkSession, n: int, similarity: Fraction) -> Column:
    """Summarize each row's shingle set: `fingerprint`, `size`, low-hash and frequent shingles.

    `low` packs the `n_low` shingles within a hash cutoff chosen for `filter_candidate_sets` at the
    given `similarity`. On the first row of each batch, `repeated` lists the shingles that occur in
    several of the batch's sets.
    """
    max_low_hash = (
        int(min(_LOW_HASH_FACTOR * (1 - similarity), 1) * (2**64 - 1)) - 2**63
    )

    def summarize(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, n)
        shingles = np.sort(sets.distinct().values)
        offsets = run_offsets(shingles)
        frequent = np.flatnonzero(np.diff(offsets) >= _MIN_REPEATS)
        repeated = struct_array(
            shingle=shingles[offsets[frequent]], n=np.diff(offsets)[frequent]
        )
        repeated_lists = list_array(
            repeated, np.minimum(np.arange(len(texts) + 1), 1) * len(frequent)
        )
        low = sets.keep(np.flatnonzero(sets.values <= max_low_hash))
        packed = binary_array(low.values, low.bounds())
        return struct_array(
            **sets.key(),
            n_low=np.diff(low.bounds()),
            low=packed,
            repeated=repeated_lists,
        )

    return text_udf(spark, summarize, _SUMMARY_SCHEMA)("text")


def filter_candidate_sets(
    summaries_df: DataFrame, sets_df: DataFrame, similarity: Fraction
) -> DataFrame:
    """Drop sets that cannot match any other from `sets_df` (one row per set, with its `n_low`).

    A match must contain at least a `similarity` fraction of a set's shingles. Low-hash shingles are
    counted across all sets, so one seen only once is unique to its set, and those alone rule out
    most texts. The hash cutoff affects how many candidates remain, but never which pairs match.
    """

    def extract_low_runs(batch: pa.RecordBatch) -> Iterator[_Runs]:
        for row_slice in text_slices(batch["low"]):
            data, offsets = flat_bytes(batch["low"][row_slice])
            headers = _mix_in_lengths(
                np.zeros(len(offsets) - 1, _HEADER_DTYPE), offsets // 8
            )
            for name in SET_KEY:
                headers[name] = batch[name][row_slice].to_numpy()
            yield _Runs(headers, data.view(np.int64))

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Runs.unpack(batches).joined()
        yield pa.record_batch(sets.key() | {"n_shared": np.diff(sets.bounds())})

    total_low = summaries_df.agg(F.sum("n_low")).first()[0] or 0
    shared_df = _pack_shared_tokens(
        summaries_df.select(*SET_KEY, "low"), extract_low_runs, total_low, summaries_df
    )
    counts_df = shared_df.mapInArrow(
        count_shared, "fingerprint bigint, size bigint, n_shared bigint"
    )
    max_overlap = col("size") - col("n_low") + coalesce("n_shared", lit(0))
    return (
        sets_df.join(counts_df, SET_KEY, "left")
        .filter(
            max_overlap * similarity.denominator >= col("size") * similarity.numerator
        )
        .drop("n_low", "n_shared")
    )


def shared_tokens(
    docs_df: DataFrame, total_shingles: int, summaries_df: DataFrame, n: int
) -> DataFrame:
    """Return each distinct set's shared shingles as `tokens`, rarest first, omitting sets with none.

    `total_shingles` is the sum of the set sizes in `docs_df`. `summaries_df` must cover those sets.
    """

    def extract_full_runs(batch: pa.RecordBatch) -> Iterator[_Runs]:
        for row_slice in text_slices(batch["text"]):
            yield _shingle_sets(batch["text"][row_slice].fill_null(""), n)

    def collect_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Runs.unpack(batches).joined().sorted()
        yield pa.record_batch(
            sets.key() | {"tokens": list_array(sets.values, sets.bounds())}
        )

    shared_df = _pack_shared_tokens(
        docs_df.select("text"), extract_full_runs, total_shingles, summaries_df
    )
    return shared_df.mapInArrow(
        collect_tokens, "fingerprint bigint, size bigint, tokens array<bigint>"
    )


def _pack_shared_tokens(
    df: DataFrame,
    extract_runs: Callable[[pa.RecordBatch], Iterator["_Runs"]],
    total_shingles: int,
    summaries_df: DataFrame,
) -> DataFrame:
    """Return packed batches of the tokens that occur in multiple sets, partitioned by set.

    Shingles are packed at eight bytes each, hash-partitioned into buckets of bounded size, and
    counted per bucket. To avoid skew, hot shingles are detected and counted from `summaries_df`,
    and salted by set fingerprint. A second shuffle regroups the shared shingles by set.
    """
    spark = df.sparkSession
    # Each set sends a header to every bucket it touches, so more buckets mean a larger shuffle.
    num_tasks = min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    num_buckets = max(num_tasks, total_shingles // _SHINGLES_PER_BUCKET + 1)
    hot_shingles = (
        summaries_df.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > total_shingles / num_buckets * _HOT_SHARE_OF_BUCKET)
        .orderBy(desc("n"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot_bc = spark.sparkContext.broadcast(
        [column.to_numpy() for column in hot_shingles.columns]
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in extract_runs(batch):
                sets = runs.distinct()
                bucket_ids = sets.values % num_buckets
                salted, _ = find_sorted(hot_bc.value[0], sets.values)
                bucket_ids[salted] = (
                    sets.heads["fingerprint"][sets.owners()[salted]] % num_buckets
                )
                yield sets.parcels(bucket_ids)

    def find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _shared_tokens(_Runs.unpack(batches).distinct(), *hot_bc.value)
        yield shared.parcels(shared.heads["fingerprint"][shared.owners()] % num_buckets)

    return (
        df.mapInArrow(assign_buckets, _PACKED_BATCH_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(find_shared, _PACKED_BATCH_SCHEMA)
        .repartitionById(num_buckets, "bucket")
    )


@dataclass(frozen=True)
class _Runs:
    """Contiguous runs of `values`, each holding all or part of the set identified in `heads`."""

    heads: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, batches: Iterator[pa.RecordBatch]) -> "_Runs":
        headers, values = bytearray(), bytearray()
        for batch in batches:
            headers += flat_bytes(batch["heads"])[0].data
            values += flat_bytes(batch["values"])[0].data
        return cls(
            np.frombuffer(headers, _HEADER_DTYPE), np.frombuffer(values, np.int64)
        )

    def parcels(self, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack the values into one row per bucket, given each value's bucket id."""
        sort_keys = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        run_indices = self.owners()[order]
        bucket_ids = bucket_ids[order]
        bucket_offsets = run_offsets(bucket_ids)
        value_offsets = run_offsets(bucket_ids, run_indices)
        headers = _mix_in_lengths(
            self.heads[run_indices[value_offsets[:-1]]], value_offsets
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
                "heads": binary_array(
                    headers, np.searchsorted(value_offsets, bucket_offsets)
                ),
                "values": binary_array(self.values[order], bucket_offsets),
            }
        )

    def key(self) -> dict[str, np.ndarray]:
        return {name: self.heads[name].astype(np.int64) for name in SET_KEY}

    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.heads["length"])

    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.bounds())

    def keep(self, indices: np.ndarray) -> "_Runs":
        """Keep only the values at `indices`, which must be in ascending order."""
        offsets = np.searchsorted(indices, self.bounds())
        return _Runs(_mix_in_lengths(self.heads, offsets), self.values[indices])

    def distinct(self) -> "_Runs":
        """Deduplicate runs by set key, assuming runs of the same set are identical."""
        order, set_offsets = self._by_set()
        return self._take(order[set_offsets[:-1]])

    def joined(self) -> "_Runs":
        """Concatenate each set's runs into a single run."""
        order, set_offsets = self._by_set()
        runs = self._take(order)
        headers = _mix_in_lengths(
            runs.heads[set_offsets[:-1]], runs.bounds()[set_offsets]
        )
        return _Runs(headers, runs.values)

    def sorted(self) -> "_Runs":
        values = self.values.copy()
        offsets = self.bounds()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        return _Runs(self.heads, values)

    def _by_set(self) -> tuple[np.ndarray, np.ndarray]:
        keys = [self.heads[name] for name in SET_KEY]
        order = np.lexsort(keys)
        return order, run_offsets(*(key[order] for key in keys))

    def _take(self, run_indices: np.ndarray) -> "_Runs":
        headers = self.heads[run_indices]
        return _Runs(
            headers,
            self.values[concat_ranges(self.bounds()[run_indices], headers["length"])],
        )


def _mix_in_lengths(headers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    headers = headers.copy()
    headers["length"] = np.diff(offsets)
    return headers


def _shingle_sets(texts: pa.Array, n: int) -> _Runs:
    """Return the distinct shingles of each text. A set's fingerprint is the sum of its hashes."""
    parts = [
        _hash_shingles(texts[row_slice], n)
        for row_slice in text_slices(texts, _HASH_SLICE_BYTES)
    ]
    headers, values = zip(*((part.heads, part.values) for part in parts))
    return _Runs(np.concatenate(headers), np.concatenate(values))


def _hash_shingles(texts: pa.Array, n: int) -> _Runs:
    word_hashes, offsets = hash_words_in_texts(texts, WHITE_SPACE)
    n_words = np.diff(offsets)
    # Zero-pad each text so that one with fewer than n words still yields a single shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n), 0)
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for step in range(n):
        hashes += padded[step : step + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    counts = np.maximum(n_words - n + 1, n_words > 0)
    shingles = hashes.view(np.int64)[
        concat_ranges(lengths_to_offsets(n_words + n)[:-1], counts)
    ]
    headers = _mix_in_lengths(
        np.zeros(len(texts), _HEADER_DTYPE), lengths_to_offsets(counts)
    )
    runs = _Runs(headers, shingles).sorted()
    sets = runs.keep(run_offsets(runs.values, runs.owners())[:-1])
    sets.heads["size"] = sets.heads["length"]
    sets.heads["fingerprint"] = np.diff(lengths_to_offsets(sets.values)[sets.bounds()])
    return sets


def _shared_tokens(
    bucket: _Runs, hot_shingles: np.ndarray, hot_counts: np.ndarray
) -> _Runs:
    """Return the bucket's shingles that occur in more than one set, encoded as tokens."""
    order = np.argsort(bucket.values)
    run_lengths = np.diff(run_offsets(bucket.values[order]))
    counts = np.empty_like(order)
    counts[order] = np.repeat(run_lengths, run_lengths)
    salted, hot_indices = find_sorted(hot_shingles, bucket.values)
    counts[salted] = hot_counts[hot_indices]
    shared = bucket.keep(np.flatnonzero(counts > 1))
    freq_classes = (_CLASSES_PER_DOUBLING * np.log2(counts[counts > 1])).astype(
        np.int64
    )
    return _Runs(
        shared.heads, freq_classes << HASH_BITS | shared.values & (2**HASH_BITS - 1)
    )
