"""Checks for lines that the reports would reject, exclude or double-count."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillroll.functions import fingerprint, sum_or_zero
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.records import MEASURES
from tillroll.operators.reports import ITEM, drop_rejected, validate_sales_lines
from tillroll.operators.suite import (
    SLICE_KEYS,
    SUITE,
    fill_missing_slices,
    explode_by_report,
    list_suite_slices,
)
from tillroll.scratch import materialize


def strict_report_check(lines: DataFrame, selection: Selection = DESSERTS) -> DataFrame:
    """Check whether each slice would pass in strict mode, before and after cleaning.

    An incomplete or malformed line fails every slice, whereas an invalid number fails only the
    slices that select its line.
    """
    is_incomplete = col("reject_reason").isin("incomplete", "malformed")
    counts_df = materialize(
        validate_sales_lines(lines, selection)
        .groupBy("category", "buyer_sex", "buyer_age")
        .agg(
            count_if(is_incomplete).alias("short"),
            count_if(col("reject_reason") == "bad_number").alias("bad"),
            count("*").alias("lines"),
        )
    )
    reports_without_period = [replace(report, period=None) for report in SUITE]
    slice_counts_df = (
        explode_by_report(counts_df, reports_without_period)
        .groupBy(*SLICE_KEYS)
        .agg(
            F.sum("lines").alias("selected_lines"),
            F.sum("bad").alias("bad_number_lines"),
        )
    )
    incomplete_count = counts_df.agg(sum_or_zero("short")).scalar()
    return fill_missing_slices(slice_counts_df, list_suite_slices(selection)).select(
        *SLICE_KEYS,
        incomplete_count.alias("short_lines"),
        "selected_lines",
        "bad_number_lines",
        (incomplete_count + col("bad_number_lines") == 0).alias("passes"),
        (col("bad_number_lines") == 0).alias("passes_after_cleaning"),
    )


def report_reconciliation(
    lines: DataFrame, selection: Selection = DESSERTS
) -> DataFrame:
    """Compute each item's revenue that is in the item report but not in the sex or age reports."""
    missing_sex = ~col("buyer_sex").isin(selection.values("buyer_sex"))
    missing_age = ~col("buyer_age").isin(selection.values("buyer_age"))
    return (
        drop_rejected(validate_sales_lines(lines, selection))
        .groupBy("category", "item_name")
        .agg(
            count_if(missing_sex | missing_age).alias("unflagged_lines"),
            F.sum("line_price").alias("total_price"),
            sum_or_zero("line_price", missing_sex).alias("no_sex_price"),
            sum_or_zero("line_price", missing_age).alias("no_age_price"),
            sum_or_zero("line_price", ~missing_sex & ~missing_age).alias(
                "fully_flagged_price"
            ),
        )
        .filter(col("unflagged_lines") > 0)
    )


def item_sales_without_redeliveries(
    lines: DataFrame, selection: Selection = DESSERTS
) -> DataFrame:
    """Build the item report deduplicated across files, with totals for the removed duplicates.

    Identical lines within a file are valid, since an item can be scanned twice. Each line therefore
    keeps its maximum count in any single file, and the remaining copies are reported as surplus.
    """
    dedup_keys = ("digest", *ITEM.keys, *MEASURES)
    return (
        drop_rejected(validate_sales_lines(lines, selection))
        .withColumn("digest", fingerprint("raw_line"))
        .groupBy(*dedup_keys, "file_name")
        .count()
        .groupBy(*dedup_keys)
        .agg(
            F.max("count").alias("real"),
            (F.sum("count") - F.max("count")).alias("surplus"),
        )
        .groupBy(*ITEM.keys)
        .agg(
            F.sum(col("real") * col("item_count")).alias("total_count"),
            F.sum(col("real") * col("line_price")).alias("total_price"),
            F.sum("surplus").alias("surplus_lines"),
            F.sum(col("surplus") * col("line_price")).alias("surplus_price"),
        )
    )
