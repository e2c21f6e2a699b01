"""License detection using phrase matching and an exact set-containment join in Spark SQL."""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.llm.columns import (
    BROADCAST_BYTES,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from tillroll.llm.license_templates import PHRASES, TEMPLATES

MAX_TEMPLATE_WORDS = 20_000

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Label each document with the licenses named or quoted anywhere in its `text`.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Adds:

    - `n_words` and `n_base`: the total word count and the number of matches of `phrases`;
    - `first_word` and `last_word`: the 0-based starts of the first and last phrase match, or null;
    - `base_labels`: the labels of the matched phrases, sorted and comma-separated;
    - `matches`: for each template label found by `match_templates`, the highest `containment` and
      the `first_word` of the earliest block with that containment;
    - `labels`: the union of phrase and template labels, sorted and comma-separated;
    - `score`: the highest containment, 0.5 if only a phrase matches, or 0 if nothing matches.

    Null text is treated as empty and gets no labels. Duplicate rows get identical results, and IDs
    may be null or duplicated.
    """
    join_key = struct(col("doc_id"), xxhash64("text").alias("text_hash"))
    best_match = F.min(struct((-col("containment")).alias("lack"), "first_word"))
    matches_df = (
        match_templates(
            docs.select(join_key.alias("doc_id"), "text"), templates, threshold
        )
        .filter("is_best")
        .groupBy(col("doc_id").alias("key"), "label")
        .agg(
            (-best_match["lack"]).alias("containment"),
            best_match["first_word"].alias("first_word"),
        )
        .groupBy("key")
        .agg(collect_list(struct("label", "containment", "first_word")).alias("value"))
    )
    temp_column = unused_column_name(docs)
    matches = coalesce(sort_array(temp_column), array())

    def build_result(words: Column, phrase_matches: Column) -> Column:
        fallback_score = when(size(phrase_matches) > 0, 0.5).otherwise(0.0)
        return struct(
            size(words).cast("long").alias("n_words"),
            size(phrase_matches).cast("long").alias("n_base"),
            array_min(phrase_matches["start"]).cast("long").alias("first_word"),
            array_max(phrase_matches["start"]).cast("long").alias("last_word"),
            _join_distinct_labels(phrase_matches["label"]).alias("base_labels"),
            _join_distinct_labels(
                concat(phrase_matches["label"], matches["label"])
            ).alias("labels"),
            coalesce(array_max(matches["containment"]), fallback_score).alias("score"),
            matches.alias("matches"),
        )

    result = let(
        _words(),
        lambda w: let(_find_phrase_matches(w, phrases), lambda p: build_result(w, p)),
    )
    return with_struct_fields(
        with_lookup(docs, temp_column, join_key, matches_df, broadcast_bytes), result
    ).drop(temp_column)


def match_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find every text block that contains at least `threshold` of a template's distinct words.

    Templates are (label, text) pairs with at most `MAX_TEMPLATE_WORDS` words in total. Blocks are
    twice as long as the longest template and overlap by half, so any template-length passage falls
    within one block, regardless of line wrapping. Returns `doc_id`, the block's `first_word`, the
    `template` index and `label`, `containment` and `is_best`. `is_best` is false when a similar
    template matches the block better, as can happen between the GPL and LGPL notices.

    Uses prefix filtering: with words sorted by ascending document frequency, a block and a template
    with enough overlap must share a word early in both, so blocks are joined to template prefixes
    only. Length and positional filters are applied next, and the full intersection is computed
    only at each pair's first shared word. Texts are not shuffled.
    """
    tokenized_templates = [_split_words(text) for _, text in templates]
    if not (
        tokenized_templates
        and all(tokenized_templates)
        and sum(map(len, tokenized_templates)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = _sort_by_document_frequency(
        docs, {word for words in tokenized_templates for word in words}
    )
    stride = max(map(len, tokenized_templates))
    catalog = _build_template_catalog(templates, vocabulary, Fraction(str(threshold)))

    def split_into_blocks(words: Column) -> Column:
        last_start = greatest(size(words) - stride - 1, lit(0))
        starts = sequence(lit(0), last_start, lit(stride))
        return transform(starts, lambda start: F.slice(words, start + 1, 2 * stride))

    block_words = col("held")
    template_words = col("wanted")
    min_overlap = col("needed")
    has_earlier_overlap = arrays_overlap(
        F.slice(block_words, 1, "place"), F.slice(template_words, 1, "wanted_place")
    )
    return (
        docs.select(
            "doc_id",
            posexplode(let(_words(), split_into_blocks)).alias("block", "words"),
        )
        .select(
            "doc_id",
            "block",
            array_intersect(_array_literal(vocabulary), "words").alias("held"),
        )
        .select("*", posexplode_outer(block_words).alias("place", "word"))
        .join(broadcast(_build_prefix_index(docs.sparkSession, catalog)), "word")
        .filter(size(block_words) >= min_overlap)
        .filter(size(block_words) - col("place") >= min_overlap)
        .filter(~has_earlier_overlap)
        .withColumn("shared", array_intersect(template_words, block_words))
        .filter(size("shared") >= min_overlap)
        .select(
            "doc_id",
            (col("block").cast("long") * stride).alias("first_word"),
            "template",
            "label",
            (size("shared") / size(template_words)).alias("containment"),
            (~exists(catalog, _is_better_match)).alias("is_best"),
        )
    )


def _words() -> Column:
    """Tokenize `text`, lowercasing only A-Z. `lower` is fastest but only correct for ASCII text."""
    text = text_or_empty()
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWER))


def _array_literal(words: Sequence[str]) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per word."""
    return split(lit(" ".join(words)), " ")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the `start` offset and `label` of every exact phrase match in `words`."""

    def match_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase))
            == _array_literal(phrase),
        )
        label_column = lit(label).alias("label")
        matches = transform(
            starts, lambda start: struct(start.alias("start"), label_column)
        )
        return when(array_contains(words, phrase[0]), matches).otherwise(no_matches)

    no_matches = array().cast("array<struct<start: int, label: string>>")
    return concat(
        no_matches,
        *(
            match_phrase(_split_words(phrase), label)
            for phrase, label in phrases.items()
        ),
    )


def _sort_by_document_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by ascending document frequency. Collects at most one row per word."""
    doc_words = array_intersect(_array_literal(sorted(vocabulary)), _words())
    counts = dict(
        docs.select(explode(doc_words).alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_template_catalog(
    templates: Sequence[tuple[str, str]], vocabulary: list[str], threshold: Fraction
) -> Column:
    """Build a constant array of templates with sorted words (`wanted`) and min overlap (`needed`)."""
    rank = {word: position for position, word in enumerate(vocabulary)}
    entries = []
    for template_index, (label, text) in enumerate(templates):
        template_words = sorted(set(_split_words(text)), key=rank.get)
        entries.append(
            struct(
                lit(template_index).alias("template"),
                lit(label).alias("label"),
                _array_literal(template_words).alias("wanted"),
                lit(math.ceil(threshold * len(template_words))).alias("needed"),
            )
        )
    return array(*entries)


def _build_prefix_index(spark: SparkSession, catalog: Column) -> DataFrame:
    """Return one row per template prefix word. Any match must contain at least one of them."""
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    templates_df = spark.range(1, numPartitions=1).select(inline(catalog))
    return templates_df.select("*", posexplode(prefix).alias("wanted_place", "word"))


def _is_better_match(other: Column) -> Column:
    """Check whether `other` is similar to the matched template and matches the block better."""
    other_overlap = size(array_intersect(other["wanted"], "held"))
    is_similar = size(array_intersect(other["wanted"], "wanted")) >= col("needed")
    current_overlap = size("shared")
    other_score = array(other_overlap / size(other["wanted"]), other_overlap)
    return is_similar & (
        other_score > array(current_overlap / size("wanted"), current_overlap)
    )
