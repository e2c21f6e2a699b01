"""File-level data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    months_between,
    trunc,
    when,
    xxhash64,
)

from tillroll.functions import (
    fingerprint,
    is_complete,
    sale_date,
    sum_or_zero,
    tidy_spaces,
    to_int,
)
from tillroll.layout import FIELD_COUNT
from tillroll.operators.filters import drop_incomplete
from tillroll.operators.records import parse_records, parse_and_drop_invalid
from tillroll.scratch import materialize


def file_quality_summary(lines: DataFrame) -> DataFrame:
    """Count quality issues and duplicate lines per file. A line can have several issues."""
    has_all_fields = col("field_count") >= FIELD_COUNT
    checks = {
        "incomplete_lines": ~has_all_fields,
        "overlong_lines": col("field_count") > FIELD_COUNT,
        "empty_names": has_all_fields & (col("item_name") == ""),
        "respaced_names": has_all_fields
        & (col("item_name") != tidy_spaces("item_name")),
        "bad_number_lines": has_all_fields
        & (to_int("item_count").isNull() | to_int("line_price").isNull()),
    }
    flagged_df = parse_records(lines).withColumns(
        {"digest": fingerprint("raw_line"), **checks}
    )
    return flagged_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[count_if(name).alias(name) for name in checks],
        (count("*") - count_distinct("digest")).alias("repeated_lines"),
    )


def late_delivered_sales(lines: DataFrame) -> DataFrame:
    """Summarize each file's late-arriving sales, which make earlier months' reports stale.

    A file is assigned to the month containing more than half of its complete, validly dated lines.
    Files with no majority month, such as backfills, are skipped.
    """
    file_window = Window.partitionBy("file_name")
    is_majority = 2 * col("line_count") > col("file_lines")
    return (
        parse_and_drop_invalid(
            drop_incomplete(parse_records(lines)), sale_date=sale_date()
        )
        .groupBy("file_name", trunc("sale_date", "month").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            sum_or_zero(to_int("line_price")).alias("total_price"),
        )
        .withColumn("file_lines", F.sum("line_count").over(file_window))
        .withColumn(
            "file_month", F.max(when(is_majority, col("month_start"))).over(file_window)
        )
        .withColumn(
            "months_late", months_between("file_month", "month_start").cast("int")
        )
        .filter(col("months_late") > 0)
        .select("file_name", "month_start", "months_late", "line_count", "total_price")
    )


def overlapping_files(lines: DataFrame) -> DataFrame:
    """Find file pairs that share at least half of the smaller file's distinct complete lines.

    Prefix filtering prevents a common line, such as a header, from pairing every file. A qualifying
    pair always shares a line from the rarer half of its smaller file (the prefix), so only those
    lines generate candidate pairs. The remaining lines are then matched for the candidates only.
    """
    blocks_df = materialize(_flag_prefix_blocks(_group_lines_into_blocks(lines)))
    smaller_df = blocks_df.withColumnsRenamed(
        {"file_name": "small", "file_lines": "small_lines"}
    )
    larger_df = blocks_df.select(
        "block", col("file_name").alias("large"), col("file_lines").alias("large_lines")
    )
    in_size_order = (col("small_lines") < col("large_lines")) | (
        (col("small_lines") == col("large_lines")) & (col("small") < col("large"))
    )
    pair_keys = ["small", "large", "small_lines", "large_lines"]
    candidates_df = materialize(
        smaller_df.filter("is_rare")
        .join(larger_df, "block")
        .filter(in_size_order)
        .groupBy(*pair_keys)
        .agg(F.sum("block_lines").alias("block_lines"))
    )
    suffix_matches_df = (
        candidates_df.select("small", "large")
        .join(smaller_df.filter(~col("is_rare")), "small")
        .join(larger_df, ["large", "block"])
    )
    overlaps_df = (
        candidates_df.unionByName(suffix_matches_df.select(candidates_df.columns))
        .groupBy(*pair_keys)
        .agg(F.sum("block_lines").alias("shared_lines"))
        .filter(2 * col("shared_lines") >= col("small_lines"))
    )
    small_first = col("small") < col("large")
    return overlaps_df.select(
        least("small", "large").alias("file_a"),
        greatest("small", "large").alias("file_b"),
        when(small_first, col("small_lines"))
        .otherwise(col("large_lines"))
        .alias("lines_a"),
        when(small_first, col("large_lines"))
        .otherwise(col("small_lines"))
        .alias("lines_b"),
        "shared_lines",
        (col("shared_lines") == col("large_lines")).alias("same_content"),
    )


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group lines found in exactly the same files into blocks, with one row per file and block.

    This reduces a redelivered file from millions of lines to a few blocks. Each set of files is
    identified by the XOR of its file name hashes (128 bits in total) to avoid collecting the names.
    """
    digests_df = materialize(
        lines.filter(is_complete("raw_line"))
        .select("file_name", fingerprint("raw_line").alias("digest"))
        .distinct()
    )
    file_sets_df = digests_df.groupBy("digest").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64(lit(1), "file_name")).alias("high"),
        bit_xor(xxhash64(lit(2), "file_name")).alias("low"),
    )
    blocks_df = file_sets_df.groupBy("holders", "high", "low").agg(
        F.min("digest").alias("digest"), count("*").alias("block_lines")
    )
    return digests_df.join(materialize(blocks_df), "digest").select(
        "file_name", col("digest").alias("block"), "holders", "block_lines"
    )


def _flag_prefix_blocks(blocks_df: DataFrame) -> DataFrame:
    """Flag each file's rarest blocks until they cover more than half of its lines."""
    file_window = Window.partitionBy("file_name")
    preceding_lines = F.sum("block_lines").over(
        file_window.orderBy("holders", "block")
    ) - col("block_lines")
    return blocks_df.withColumn(
        "file_lines", F.sum("block_lines").over(file_window)
    ).withColumn("is_rare", 2 * preceding_lines <= col("file_lines"))
