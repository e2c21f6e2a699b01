"""Benchmark contamination detection for training text, using one FM-index per document shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillroll.llm.batches import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    struct_array,
    text_udf,
)
from tillroll.llm.columns import with_struct_fields, with_rewritten_text
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from tillroll.scratch import materialize

SHARD_BYTES = 4 * 1024 * 1024
BLOCK_BYTES = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint, start_byte: bigint, end_byte: bigint>>"
_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, items array<string>, clean_text string"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every n-gram of `window` words that `text` shares with a benchmark item.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Items
    shorter than `window` must match in full. `benchmark` has `item_id` and `text` columns. Adds:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `spans`: the matches in word and UTF-8 byte offsets, merged if overlapping or adjacent;
    - `clean_text`: the text with the spans removed;
    - `items`: the distinct IDs of the matched items, as sorted strings;
    - `contaminated`: whether `n_hit` is nonzero and at least `min_hit_percent` of `n_words`.

    Null and empty texts have no words, never match and are left unchanged. Rows are processed
    independently, so duplicates get identical results. An item with a null ID still matches but is
    omitted from `items`. An empty benchmark leaves every document clean.

    Documents are not shuffled: each task indexes about `shard_bytes` of whole texts at a time. The
    benchmark is sized and then broadcast in blocks of about `block_bytes`, with one pass per block.
    """
    result_df = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "items": array().cast("array<string>")}
    )
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    ):
        if block_index:
            result_df = materialize(result_df)
        result_df = with_struct_fields(
            result_df, _search_block(docs.sparkSession, block, shard_bytes)
        )
    n_hit = col("n_hit")
    return result_df.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * col("n_words")),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated rows and remove any benchmark matches from the remaining texts.

    Updates `n_chars` if present. See `find_contamination` for options and edge cases.
    """

    def decontaminate(df: DataFrame) -> DataFrame:
        flagged_df = find_contamination(df, benchmark, **options)
        return flagged_df.filter(~col("contaminated")).withColumn(
            "text", col("clean_text")
        )

    return with_rewritten_text(docs, decontaminate)


@dataclass(frozen=True)
class _Phrases:
    """Benchmark n-grams, each `numbers[start:start + length]`, with its item index in `owners`."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), ngram_counts
        )
        return cls(
            words.vocabulary,
            words.numbers,
            concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32),
            np.minimum(word_counts, window).astype(np.int32)[item_indices],
            item_indices,
            items["item_id"].combine_chunks(),
        )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", *items_df.columns)))).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    for block_index in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(n_blocks)) == block_index
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _Phrases.of(block_df.toArrow(), window)
        )


def _search_block(spark: SparkSession, block: Broadcast, shard_bytes: int) -> Column:
    """Return the matches for one benchmark block, merged with those from previous blocks."""

    def search_shard(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        starts, lengths, new_items = _find_occurrences(words, block.value)
        previous_spans = spans.flatten()
        text_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts = np.append(
            starts, text_offsets + previous_spans.field("first_word").to_numpy()
        )
        lengths = np.append(lengths, previous_spans.field("n_words").to_numpy())
        spans, n_hit = _merge_spans(words, starts, starts + lengths)
        items = items.to_pylist()
        for text_index, item_ids in new_items.items():
            items[text_index] = sorted({*items[text_index], *item_ids})
        return struct_array(
            n_words=np.diff(words.bounds),
            n_hit=n_hit,
            spans=spans,
            items=pa.array(items, pa.list_(pa.string())),
            clean_text=pa.array(
                map(_remove_spans, texts, spans.to_pylist()), pa.string()
            ),
        )

    return text_udf(spark, search_shard, _MATCH_SCHEMA, shard_bytes)(
        "text", "spans", "items"
    )


def _find_occurrences(
    words: Words, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, dict[int, list[str]]]:
    """Return the word offset and length of each match in a shard, and matched item IDs by text."""
    index = FMIndex(
        np.insert(words.numbers + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
    )
    vocab_to_shard = (
        pc.index_in(phrases.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    word_ids = vocab_to_shard[phrases.numbers]
    oov_cumsum = lengths_to_offsets(word_ids < 0)
    candidates = np.flatnonzero(
        oov_cumsum[phrases.starts] == oov_cumsum[phrases.starts + phrases.lengths]
    )
    first_rows, counts = index.search(
        word_ids + _FIRST_WORD, phrases.starts[candidates], phrases.lengths[candidates]
    )
    # Identical n-grams share a suffix array range, so locate each once even if many items have it.
    matches = np.stack(
        [first_rows, counts, phrases.lengths[candidates], phrases.owners[candidates]]
    )
    first_rows, counts, lengths, item_indices = np.unique(
        matches[:, counts > 0], axis=1
    )
    group_offsets = run_offsets(first_rows, lengths)
    group_starts = group_offsets[:-1]
    positions = index.locate(
        concat_ranges(first_rows[group_starts], counts[group_starts])
    )
    ngram_indices = np.repeat(np.arange(len(group_starts)), counts[group_starts])
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    item_ids_by_text = {}
    hit_texts, hit_ngrams = np.divmod(
        sorted_distinct(text_indices << 32 | ngram_indices), 2**32
    )
    hit_offsets = run_offsets(hit_texts)
    for start, end in zip(hit_offsets, hit_offsets[1:]):
        ngrams = hit_ngrams[start:end]
        hit_items = sorted_distinct(
            item_indices[
                concat_ranges(
                    group_offsets[ngrams],
                    group_offsets[ngrams + 1] - group_offsets[ngrams],
                )
            ]
        )
        item_ids_by_text[hit_texts[start]] = (
            phrases.item_ids.take(hit_items).drop_null().to_pylist()
        )
    return (
        positions - text_indices,
        lengths[group_starts][ngram_indices],
        item_ids_by_text,
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge shard-level word ranges and return each text's spans and matched word count."""
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    ends = np.maximum.accumulate(ends[sort_order])
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    group_offsets = run_offsets(text_indices, group_ids)
    starts = starts[group_offsets[:-1]]
    ends = ends[group_offsets[1:] - 1]
    text_indices = text_indices[group_offsets[:-1]]
    spans = struct_array(
        first_word=starts - words.bounds[text_indices],
        n_words=ends - starts,
        start_byte=words.starts[starts] - words.text_starts[text_indices],
        end_byte=words.ends[ends - 1] - words.text_starts[text_indices],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return list_array(spans, span_offsets), np.diff(
        lengths_to_offsets(ends - starts)[span_offsets]
    )


def _remove_spans(text: pa.Scalar, spans: list[dict]) -> bytes | None:
    """Remove the spans from a text. Return None if there are none, to avoid sending it back."""
    if not spans:
        return None
    data = text.as_buffer().to_pybytes()
    starts = [0, *(span["end_byte"] for span in spans)]
    ends = [*(span["start_byte"] for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))
