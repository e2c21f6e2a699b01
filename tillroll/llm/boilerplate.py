"""Per-host line deduplication: drop lines that appear on a large fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.llm.columns import (
    BROADCAST_BYTES,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from tillroll.operators.joins import join_totals

_TRIM_CHARS = " \t\r\x0b\x0c"


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: ColumnOrName = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, or a small site would lose all its text.
    The default is the lowest value that preserves a page with one duplicate. Lines are split on
    line feeds and trimmed for comparison only; retained lines are unchanged. Adds `n_lines` and
    `n_dropped_lines`.

    Every row counts as a page, including duplicates and rows without text, and a line counts once
    per page. Rows with a null host are grouped together. Lines at exactly `max_ratio` and blank
    lines are kept. Null text stays null and, like empty text, has zero lines. A page containing
    only boilerplate is kept with empty text.

    Only line hashes are counted and shuffled, after map-side aggregation. Regardless of page count,
    a host's number of boilerplate lines is bounded by its mean lines per page divided by
    `max_ratio`, so the hashes are joined to its pages as a single array.
    """
    host_key = xxhash64(host)
    pages = docs.select(host_key.alias("key"), "text")
    page_counts = pages.groupBy("key").agg(count("*").alias("site_pages"))
    line_keys = array_distinct(array_compact(transform(_split_lines(), _line_key)))
    boilerplate = (
        pages.select("key", explode(line_keys).alias("line"))
        .groupBy("key", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .transform(join_totals, page_counts, "key")
        .filter(col("pages") / col("site_pages") > max_ratio)
        .groupBy("key")
        .agg(collect_list("line").alias("value"))
    )
    temp_col = unused_column_name(docs)
    joined = with_lookup(docs, temp_col, host_key, boilerplate, broadcast_bytes)
    cleaned = let(
        _split_lines(),
        lambda lines: _remove_boilerplate_lines(lines, coalesce(temp_col, array())),
    )
    return with_struct_fields(joined, cleaned).drop(temp_col)


def _split_lines() -> Column:
    return when(text_or_empty() != "", split("text", "\n")).otherwise(array())


def _line_key(line: Column) -> Column:
    """Return the hash used to compare lines, or null for a blank line."""
    trimmed = trim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _remove_boilerplate_lines(lines: Column, boilerplate_keys: Column) -> Column:
    def filter_lines(matched_keys: Column) -> Column:
        return F.filter(
            lines,
            lambda line: ~array_contains(matched_keys, _line_key(line)).eqNullSafe(
                True
            ),
        )

    def build_result(retained_lines: Column) -> Column:
        return struct(
            when(col("text").isNotNull(), array_join(retained_lines, "\n")).alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(retained_lines)).cast("long").alias("n_dropped_lines"),
        )

    matched_keys = array_intersect(boilerplate_keys, transform(lines, _line_key))
    return let(let(matched_keys, filter_lines), build_result)
