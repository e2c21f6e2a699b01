"""Item-level sales analytics by revenue, time and store location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    lit,
    transform,
    when,
)

from tillroll.functions import filled, hour_of_day, month_of_year, sum_or_zero
from tillroll.layout import DESSERT_CATEGORIES
from tillroll.operators.filters import filter_category
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.records import parse_and_drop_invalid
from tillroll.scratch import materialize

HOURS = range(24)
MONTHS = range(1, 13)


def item_abc_classes(
    records: DataFrame, a_percent: int = 70, b_percent: int = 90
) -> DataFrame:
    """Assign ABC classes to the items in each category by cumulative revenue.

    An item is class A if higher-ranked items account for less than `a_percent` of the revenue,
    class B if they account for less than `b_percent`, and class C otherwise. Items without
    positive revenue are excluded.
    """
    item_totals = materialize(
        parse_and_drop_invalid(
            records.filter(filled("category", "item_name")), "line_price"
        )
        .groupBy("category", "item_name")
        .agg(F.sum("line_price").alias("total_price"))
        .filter(col("total_price") > 0)
    )
    ranked = with_running_totals(
        item_totals,
        ["category"],
        [desc("total_price"), "item_name"],
        item_rank=lit(1),
        cumulative=col("total_price"),
    )
    category_totals = item_totals.groupBy("category").agg(
        F.sum("total_price").alias("revenue")
    )
    preceding_revenue_x100 = (col("cumulative") - col("total_price")).cast(
        "decimal(20)"
    ) * 100
    revenue = col("revenue").cast("decimal(20)")
    return ranked.join(category_totals, "category").select(
        *item_totals.columns,
        "item_rank",
        (col("cumulative") / col("revenue")).alias("cumulative_share"),
        when(preceding_revenue_x100 < revenue * a_percent, "A")
        .when(preceding_revenue_x100 < revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def item_month_matrix(
    records: DataFrame, categories: Sequence[str] = DESSERT_CATEGORIES
) -> DataFrame:
    """Pivot units sold per item by calendar month, with an extra column for invalid months."""
    month = coalesce(month_of_year(), lit(0))
    sales = parse_and_drop_invalid(
        filter_category(records, categories), "item_count", month=month
    )
    month_by_column = {f"units_{number:02}": number for number in MONTHS} | {
        "units_other": 0
    }
    return sales.groupBy("category", "item_name").agg(
        *[
            sum_or_zero("item_count", col("month") == number).alias(name)
            for name, number in month_by_column.items()
        ],
        F.sum("item_count").alias("total_count"),
    )


def item_peak_hours(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    window_hours: int = 3,
) -> DataFrame:
    """Find the sliding window of `window_hours` in which each item sells the most units.

    Windows may wrap past midnight, and ties go to the earliest start hour. Returns are excluded.
    """
    filtered = filter_category(records, categories).filter(filled("item_name"))
    sales = parse_and_drop_invalid(filtered, "item_count", hour=hour_of_day()).filter(
        col("item_count") > 0
    )
    hourly_units = array(
        *[sum_or_zero("item_count", col("hour") == hour) for hour in HOURS]
    )
    window_totals = transform(
        "by_hour",
        lambda _, start: aggregate(
            F.slice(concat("by_hour", "by_hour"), start + 1, window_hours),
            lit(0).cast("bigint"),
            lambda acc, units: acc + units,
        ),
    )
    peak_units = array_max("bands")
    return (
        sales.groupBy("category", "item_name")
        .agg(F.sum("item_count").alias("total_count"), hourly_units.alias("by_hour"))
        .withColumn("bands", window_totals)
        .select(
            "category",
            "item_name",
            "total_count",
            (array_position("bands", peak_units) - 1).cast("int").alias("peak_start"),
            peak_units.alias("peak_count"),
            (peak_units / col("total_count")).alias("peak_share"),
        )
    )


def item_purchase_index(
    records: DataFrame, categories: Sequence[str] = DESSERT_CATEGORIES
) -> DataFrame:
    """Compute each item's units per 1,000 receipts (across all categories) by location type."""
    valid_records = records.filter(filled("store_location", "receipt_id"))
    location_totals = valid_records.groupBy("store_location").agg(
        count_distinct("receipt_id").alias("location_receipts")
    )
    item_totals = (
        parse_and_drop_invalid(
            filter_category(valid_records, categories).filter(filled("item_name")),
            "item_count",
        )
        .groupBy("store_location", "category", "item_name")
        .agg(
            count_distinct("receipt_id").alias("item_receipts"),
            F.sum("item_count").alias("total_count"),
        )
    )
    return item_totals.join(location_totals, "store_location").select(
        "store_location",
        "category",
        "item_name",
        "location_receipts",
        "item_receipts",
        "total_count",
        (1000.0 * col("total_count") / col("location_receipts")).alias(
            "purchase_index"
        ),
    )
