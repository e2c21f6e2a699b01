"""Receipt-level aggregation and category co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    when,
)

from tillroll.functions import filled, null_if_empty, sale_time, sum_or_zero
from tillroll.layout import DESSERT_CATEGORIES
from tillroll.operators.filters import filter_category
from tillroll.operators.records import parse_measures
from tillroll.scratch import materialize


def receipt_baskets(records: DataFrame) -> DataFrame:
    """Return one row per receipt with its earliest valid timestamp, totals and sorted item names.

    Location and buyer flags are null unless their non-empty values all match. Rows are partially
    aggregated before the shuffle, so a receipt's size scales with distinct items, not row count.
    """

    def unique_value_or_null(name: str) -> Column:
        min_value = F.min(null_if_empty(name))
        max_value = F.max(null_if_empty(name))
        return when(min_value == max_value, min_value).alias(name)

    has_valid_measures = col("item_count").isNotNull() & col("line_price").isNotNull()
    return (
        parse_measures(records.filter(filled("receipt_id")))
        .withColumn("sold_at", sale_time())
        .groupBy("receipt_id")
        .agg(
            F.min("sold_at").alias("sold_at"),
            *map(unique_value_or_null, ("store_location", "buyer_sex", "buyer_age")),
            count("*").alias("row_count"),
            sum_or_zero("item_count", has_valid_measures).alias("total_count"),
            sum_or_zero("line_price", has_valid_measures).alias("total_price"),
            sort_array(collect_set(null_if_empty("item_name"))).alias("item_names"),
        )
    )


def companion_categories(
    records: DataFrame, categories: Sequence[str] = DESSERT_CATEGORIES
) -> DataFrame:
    """Return the other categories co-purchased with each item in `categories`, with their lift.

    Both sides are deduplicated per receipt before the join, so even the largest receipt
    produces no more rows than the result has.
    """
    valid_records = records.filter(filled("receipt_id", "category"))
    receipt_categories = materialize(
        valid_records.select(
            "receipt_id", col("category").alias("companion")
        ).distinct()
    )
    items = filter_category(valid_records, categories).filter(filled("item_name"))
    cooccurrences = materialize(
        items.select("receipt_id", "category", "item_name")
        .distinct()
        .join(receipt_categories, "receipt_id")
        .groupBy("category", "item_name", "companion")
        .agg(count("*").alias("joint_receipts"))
    )
    is_same_category = col("companion") == col("category")
    item_receipts = cooccurrences.filter(is_same_category).select(
        "category", "item_name", col("joint_receipts").alias("item_receipts")
    )
    n_receipts = receipt_categories.agg(count_distinct("receipt_id")).scalar()
    shares = receipt_categories.groupBy("companion").agg(
        (count("*") / n_receipts).alias("share")
    )
    confidence = col("joint_receipts") / col("item_receipts")
    return (
        cooccurrences.filter(~is_same_category)
        .join(item_receipts, ["category", "item_name"])
        .join(shares, "companion")
        .select(
            *cooccurrences.columns,
            confidence.alias("confidence"),
            (confidence / col("share")).alias("lift"),
        )
    )
