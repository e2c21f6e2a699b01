"""Per-language character n-gram models with interpolated Kneser-Ney smoothing, trained on Spark."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    inline,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    right,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillroll.llm.batches import (
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    text_slices,
    text_udf,
)
from tillroll.llm.columns import (
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from tillroll.llm.tables import take_smallest_rows
from tillroll.scratch import materialize, release
from tillroll.session import ship_library

SLICE_BYTES = 2 * 1024 * 1024

_START, _SPACE = ord("^"), ord(" ")
_ENTRY_COLUMNS = ("hash", "lang", "share", "mass")
_UNICODE_SIZE = 0x110000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _HashTable:
    """Values keyed by hash and language. Entries for `hashes[i]` span `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, value_col: str) -> "_HashTable":
        """Index `value_col` by `hash` and `lang`, deduplicating on that key."""
        hashes = entries["hash"].to_numpy().view(np.uint64)
        languages = entries["lang"].to_numpy()
        values = entries[value_col].to_numpy()
        order = np.lexsort((languages, hashes))
        order = order[run_offsets(hashes[order], languages[order])[:-1]]
        offsets = run_offsets(hashes[order])
        return cls(
            hashes[order[offsets[:-1]]], offsets, languages[order], values[order]
        )

    def lookup(self, hashes: np.ndarray, n_languages: int) -> np.ndarray:
        """Return a language-by-hash matrix of values, with 0 for missing entries."""
        matched, positions = find_sorted(self.hashes, hashes)
        counts = self.bounds[positions + 1] - self.bounds[positions]
        indices = concat_ranges(self.bounds[positions], counts)
        matrix = np.zeros((n_languages, len(hashes)))
        matrix[self.languages[indices], np.repeat(matched, counts)] = self.values[
            indices
        ]
        return matrix


@dataclass(frozen=True)
class CharacterModels:
    """One model per language, backed by two sorted hash arrays.

    `grams` holds each n-gram's discounted probability given its context, and `contexts` holds their
    sum per context. The remaining mass backs off to the next shorter context, and finally to
    `floor`.

    If the arrays hold only the most frequent n-grams, each with all its languages, `stored` is the
    full table of entries, from which `with_model_scores` fetches the rest.
    """

    languages: tuple[str, ...]
    order: int
    floor: float
    grams: _HashTable
    contexts: _HashTable
    stored: DataFrame | None = None

    def missing_hashes(self, texts: pa.Array) -> np.ndarray:
        """Return the hashes of the n-grams and contexts in `texts` that are not in memory."""
        ngrams, _, _ = _distinct_ngrams(texts, self.order)
        substrings = [
            ngrams[:, start:end] for start in range(self.order) for end in (-1, None)
        ]
        hashes = sorted_distinct(
            np.concatenate([_hash_ngrams(part) for part in substrings])
        )
        return np.delete(hashes, find_sorted(self.grams.hashes, hashes)[0]).view(
            np.int64
        )

    def cross_entropies(
        self, texts: pa.Array, fetched: pa.Table | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count.

        Both are 0 for a text with no letters. `fetched` contains the stored entries for the
        texts' `missing_hashes`.
        """
        if self.stored is not None and fetched is None:
            raise ValueError(
                "a part of these models is stored; score texts by with_judgement"
            )
        tables = [
            (self.grams, self.contexts),
            *([_build_hash_tables(fetched)] if fetched else []),
        ]
        ngrams, ngram_ids, lengths = _distinct_ngrams(texts, self.order)
        n_languages = len(self.languages)
        probs = np.full((n_languages, len(ngrams)), self.floor)
        for start in reversed(range(self.order)):
            for _, context_table in tables:
                probs *= 1 - context_table.lookup(
                    _hash_ngrams(ngrams[:, start:-1]), n_languages
                )
            for ngram_table, _ in tables:
                probs += ngram_table.lookup(
                    _hash_ngrams(ngrams[:, start:]), n_languages
                )
        bits = np.zeros((len(texts), n_languages))
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        for lang_id, neg_log_probs in enumerate(-np.log2(probs)):
            bits[lengths > 0, lang_id] = np.add.reduceat(
                neg_log_probs.take(ngram_ids), starts
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def fit_character_models(
    examples: DataFrame,
    languages: Iterable[str],
    order: int,
    discount: float,
    max_grams: int,
) -> CharacterModels:
    """Fit smoothed n-gram models on the `lang` and `text` columns of all rows.

    No n-grams are pruned. Up to `max_grams` of the most frequent entries are held in memory and the
    rest stay in a materialized table, so `max_grams` does not affect any cross-entropy.
    """
    languages = sorted(languages)
    entries = materialize(_build_smoothed_entries(examples, languages, order, discount))
    n_entries, alphabet_size = entries.agg(
        count("*"), count_distinct(when(col("length") == 1, col("hash")))
    ).first()
    top_entries = (
        entries
        if n_entries <= max_grams
        else _most_frequent_entries(entries, max_grams)
    )
    tables = _build_hash_tables(top_entries.select(*_ENTRY_COLUMNS).toArrow())
    release(top_entries)
    stored = None if top_entries is entries else entries.select(*_ENTRY_COLUMNS)
    return CharacterModels(
        tuple(languages), order, 1 / (alphabet_size + 1), *tables, stored
    )


def with_model_scores(
    docs: DataFrame,
    models: CharacterModels,
    score_func: Callable[[np.ndarray, np.ndarray], pa.Array],
    schema: str,
) -> DataFrame:
    """Add the `schema` columns by applying `score_func` to the `cross_entropies` of each `text`.

    Fully in-memory models need no shuffle. Otherwise, rows are materialized in blocks of about
    `SLICE_BYTES` of text, and each block fetches its missing entries by joining on their hashes.
    Hashes are deduplicated per block, so each is fetched once however many texts contain it.
    """
    spark = docs.sparkSession
    broadcast_models = spark.sparkContext.broadcast(replace(models, stored=None))

    def score(texts: pa.Array, fetched: pa.Table | None = None) -> pa.Array:
        return score_func(*broadcast_models.value.cross_entropies(texts, fetched))

    if models.stored is None:
        return with_struct_fields(
            docs, text_udf(spark, score, schema, SLICE_BYTES)("text")
        )

    def assign_block_id(texts: pa.Array, row_ids: pa.Array) -> pa.Array:
        return pa.repeat(row_ids[0], len(texts))

    def emit_missing_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(batch["block"].to_numpy()).tolist()
            for start, end in zip(offsets, offsets[1:]):
                hashes = broadcast_models.value.missing_hashes(batch["text"][start:end])
                block_ids = pa.repeat(batch["block"][start], len(hashes))
                yield pa.record_batch({"block": block_ids, "hash": hashes})

    def score_block(block: pa.Table, fetched: pa.Table) -> pa.Table:
        values = score(block["text"].combine_chunks(), fetched)
        return pa.table({"key": block["key"], "value": values})

    # The generated IDs are nondeterministic, so materialize them before using them as join keys.
    keyed_docs = materialize(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        ).withColumn(
            "block",
            text_udf(spark, assign_block_id, "long", SLICE_BYTES)("row.text", "number"),
        )
    )
    text = text_or_empty("row.text").alias("text")
    lookup_keys = keyed_docs.select("block", text).mapInArrow(
        emit_missing_hashes, "block bigint, hash bigint"
    )
    scores = (
        keyed_docs.select("block", col("number").alias("key"), text)
        .groupBy("block")
        .cogroup(lookup_keys.join(models.stored, "hash").groupBy("block"))
        .applyInArrow(score_block, f"key bigint, value struct<{schema}>")
    )
    temp_col = unused_column_name(docs)
    scored = with_lookup(keyed_docs, temp_col, col("number"), scores).select(
        "row.*", temp_col
    )
    return with_struct_fields(scored, col(temp_col)).drop(temp_col)


def _build_smoothed_entries(
    examples: DataFrame, languages: list[str], order: int, discount: float
) -> DataFrame:
    """Build one entry per language and string, with its n-gram `share` and context `mass`."""

    def hash_padded(ngrams: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            "".join(ngrams.to_pylist()).encode("utf-32-le"), "<u4"
        )
        return pa.array(_hash_ngrams(code_points.reshape(-1, order)).view(np.int64))

    ngram, length = col("gram"), F.length("gram")
    suffixes = transform(sequence(lit(1), lit(order)), lambda n: right(ngram, n))
    ngram_counts = (
        _count_ngrams(examples, order)
        .select("lang", explode(suffixes).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # The top order uses raw counts; lower orders use continuation counts (distinct predecessors).
    raw_count = when(length == order, struct(ngram, col("n").alias("weight")))
    suffix = substring(ngram, 2, order).alias("gram")
    continuation = when(length > 1, struct(suffix, lit(1).cast("long").alias("weight")))
    prefix = left(ngram, length - 1)
    context_window = Window.partitionBy("lang", prefix)
    share = col("share")
    mass = col("mass")
    zero = lit(0.0)
    ngram_entry = struct(ngram, share, zero.alias("mass"))
    context_entry = struct(prefix.alias("gram"), zero.alias("share"), mass)
    total = F.sum("weight").over(context_window)
    n_types = count("*").over(context_window)
    smoothed = {
        "share": (col("weight") - discount) / total,
        "mass": 1 - discount * n_types / total,
    }
    lang_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ngram_hash = text_udf(examples.sparkSession, hash_padded, "bigint")(
        lpad(ngram, order, "\0")
    )
    return (
        ngram_counts.select(
            "lang", "n", inline(array_compact(array(raw_count, continuation)))
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
        .withColumns(smoothed)
        .select(
            lang_id.cast("short").alias("lang"),
            "n",
            inline(array(ngram_entry, context_entry)),
        )
        .groupBy("lang", "gram")
        .agg(*(F.max(name).alias(name) for name in ("n", "share", "mass")))
        .select(
            ngram_hash.alias("hash"),
            "lang",
            "share",
            "mass",
            "n",
            length.alias("length"),
        )
    )


def _most_frequent_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Materialize up to `limit` entries for the most frequent strings, all or none per string."""
    hash_window = Window.partitionBy("hash")
    group_size = count("*").over(hash_window)
    counted = entries.withColumns(
        {"n": F.sum("n").over(hash_window), "siblings": group_size}
    )
    top_entries = take_smallest_rows(counted, limit, -col("n"), "hash")
    complete = top_entries.withColumn("held", group_size).filter(
        col("held") == col("siblings")
    )
    return materialize(complete, replacing=top_entries)


def _build_hash_tables(entries: pa.Table) -> tuple[_HashTable, _HashTable]:
    contexts = entries.filter(pa.array(entries["mass"].to_numpy() > 0))
    return _HashTable.of(entries, "share"), _HashTable.of(contexts, "mass")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count highest-order n-grams as `lang`, `gram` and `n`, pre-aggregated per Arrow batch."""

    def count_slice(texts: pa.Array) -> pa.Table:
        ngrams, ngram_ids, _ = _distinct_ngrams(texts, order)
        ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
        return pa.table(
            {"gram": ngram_strings, "n": np.bincount(ngram_ids, minlength=len(ngrams))}
        )

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for label_index, language in enumerate(labels.dictionary):
                texts = batch["text"].filter(labels.indices.to_numpy() == label_index)
                partials = [
                    count_slice(texts[chunk])
                    for chunk in text_slices(texts, SLICE_BYTES)
                ]
                sums = (
                    pa.concat_tables(partials)
                    .group_by("gram", False)
                    .aggregate([("n", "sum")])
                )
                counts = {
                    "lang": pa.repeat(language, len(sums)),
                    "gram": sums[0],
                    "n": sums[1],
                }
                yield from pa.table(counts).to_batches()

    ship_library(examples.sparkSession)
    return examples.select("lang", "text").mapInArrow(
        count_per_batch, "lang string, gram string, n bigint"
    )


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, each character's n-gram index, and text lengths.

    Texts are lowercased, runs of non-letters collapse to one space, and each text ends in a space.
    """
    padded_texts = [
        " " * order + text + " " if any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer(
        ("".join(padded_texts) + " " * order).encode("utf-32-le"), "<u4"
    )
    characters = _case_folding_table().take(code_points)
    characters[offsets[:, None] + np.arange(order - 1)] = _START
    keep_mask = characters != _SPACE
    keep_mask[1:] |= characters[:-1] != _SPACE
    characters = characters[keep_mask]
    windows = sliding_window_view(characters, order)
    is_scored = (windows[:, -1] != _START) & (windows[:, -2] != _START)
    positions = np.flatnonzero(is_scored)
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    distinct_positions = np.empty(len(encoded.dictionary), np.int64)
    distinct_positions[ngram_ids] = positions
    runs = run_offsets(is_scored)
    lengths = np.zeros(len(padded_texts), np.int64)
    lengths[np.diff(offsets) > 0] = np.diff(runs)[is_scored[runs[:-1]]]
    return np.ascontiguousarray(windows[distinct_positions]), ngram_ids, lengths


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_FACTOR
    return hashes


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase and the rest to a space."""
    table = np.full(_UNICODE_SIZE, _SPACE, "<u4")
    for code_point in range(_UNICODE_SIZE):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
