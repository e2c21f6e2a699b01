"""Approximate distinct counts using HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
)

from tillroll.functions import filled, sale_date
from tillroll.operators.records import parse_and_drop_invalid

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Small sets use far less space.
LOG2_REGISTERS = 14


def approx_receipts_per_item(records: DataFrame) -> DataFrame:
    """Estimate distinct receipts per item, by raw `sale_month` value and across `all_months`.

    The overall estimate merges the monthly sketches, so the records are only sketched once.
    """
    item_keys = ("category", "item_name")
    monthly = (
        records.filter(filled(*item_keys, "receipt_id"))
        .groupBy(*item_keys, "sale_month")
        .agg(hll_sketch_agg("receipt_id", LOG2_REGISTERS).alias("receipts"))
    )
    overall = monthly.groupBy(*item_keys).agg(
        hll_union_agg("receipts").alias("receipts")
    )
    return (
        monthly.withColumn("all_months", lit(False))
        .unionByName(
            overall.withColumn("all_months", lit(True)), allowMissingColumns=True
        )
        .select(
            *item_keys,
            "all_months",
            "sale_month",
            hll_sketch_estimate("receipts").alias("approx_receipts"),
        )
    )


def daily_assortment(records: DataFrame) -> DataFrame:
    """Compute `row_count` and an HLL sketch of the barcodes sold per category and day."""
    return (
        parse_and_drop_invalid(
            records.filter(filled("category", "jan_code")), sale_date=sale_date()
        )
        .groupBy("category", "sale_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("jan_code", LOG2_REGISTERS).alias("codes"),
        )
    )


def rolling_assortment(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct barcodes sold in each trailing window from `daily_assortment` sketches."""
    category_window = Window.partitionBy("category").orderBy("day")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("codes").over(category_window.rangeBetween(1 - days, 0))
        ).alias(f"approx_codes_{days}")
        for days in window_days
    ]
    with_epoch_day = sketches.withColumn("day", unix_date("sale_date"))
    return with_epoch_day.select("category", "sale_date", "row_count", *estimates)
