"""Sales and exact receipt counts by category, location, sex and age band, with all subtotals.

A naive cube with a distinct count would shuffle every receipt 16 times. However, nearly every
receipt has a single location, sex and age band. Such a receipt counts once per category when
grouping by category, and once overall when category is rolled up. These counts are additive, so
the distinct count is only needed for the few receipts with inconsistent dimension values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    first,
    grouping,
    grouping_id,
    last,
    row_number,
    struct,
    when,
)

from tillroll.functions import null_if_empty
from tillroll.operators.records import MEASURES, parse_and_drop_invalid
from tillroll.operators.reports import TOTALS, sales_totals

RECEIPT_DIMENSIONS = ("store_location", "buyer_sex", "buyer_age")
DIMENSIONS = ("category", *RECEIPT_DIMENSIONS)


def category_sales_cube(records: DataFrame) -> DataFrame:
    """Aggregate units, revenue and receipt counts for every subset of `DIMENSIONS`.

    `rolled_up` is the grouping ID: one bit is set per rolled-up dimension, with the first
    dimension as the most significant bit.
    """
    additive_count = when(grouping("category") == 0, F.sum("per_category")).otherwise(
        F.sum("over_categories")
    )
    return (
        _preaggregate_cube_cells(records)
        .cube(*DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in TOTALS],
            (additive_count + count_distinct("mixed_receipt")).alias("receipt_count"),
        )
        .select("rolled_up", *DIMENSIONS, *TOTALS, "receipt_count")
    )


def _preaggregate_cube_cells(records: DataFrame) -> DataFrame:
    """Aggregate sales per cube cell, keeping separate rows only for each `mixed_receipt`.

    Rows are summed per cell first, so a window partition has at most one row per cube cell.
    """
    receipt_window = Window.partitionBy("receipt_id").orderBy(*RECEIPT_DIMENSIONS)
    full_frame = receipt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_consistent = first(struct(*RECEIPT_DIMENSIONS)).over(full_frame) == last(
        struct(*RECEIPT_DIMENSIONS)
    ).over(full_frame)
    is_additive = col("agrees") & col("receipt_id").isNotNull()
    return (
        parse_and_drop_invalid(records, *MEASURES)
        .groupBy(null_if_empty("receipt_id").alias("receipt_id"), *DIMENSIONS)
        .agg(*sales_totals())
        .withColumns(
            {"agrees": is_consistent, "cell_no": row_number().over(receipt_window)}
        )
        .groupBy(
            *DIMENSIONS, when(~is_additive, col("receipt_id")).alias("mixed_receipt")
        )
        .agg(
            *[F.sum(name).alias(name) for name in TOTALS],
            count_if(is_additive).alias("per_category"),
            count_if(is_additive & (col("cell_no") == 1)).alias("over_categories"),
        )
    )
