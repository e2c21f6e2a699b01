"""Sales by buyer segment, based on the sex and age flags entered at the point of sale."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tillroll.functions import filled, ratio, sum_or_zero
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.records import (
    MEASURES,
    parse_and_drop_invalid,
    with_age_label,
    with_sex_label,
)
from tillroll.operators.reports import AGE_AND_SEX, TOTALS, sales_report, sales_totals


def labelled_buyer_sales(
    records: DataFrame, selection: Selection = DESSERTS
) -> DataFrame:
    """Return labelled sales per category and buyer segment. Sex must be known; age is optional."""
    group_cols = ("category", "buyer_sex", "buyer_age")
    sales = parse_and_drop_invalid(
        records.filter(selection.matches("buyer_sex")), *MEASURES
    )
    totals = sales.groupBy(*group_cols).agg(*sales_totals())
    return with_age_label(with_sex_label(totals)).select(
        *group_cols, "sex_label", "age_label", *TOTALS
    )


def top_items_by_segment(
    records: DataFrame, selection: Selection = DESSERTS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` items by revenue for each sex, age band and category."""
    segment_cols = ("buyer_sex", "buyer_age", "category")
    totals = sales_report(records.filter(filled("item_name")), AGE_AND_SEX, selection)
    top_items = top_n_per_group(
        totals, segment_cols, [desc("total_price"), "item_name"], top_n, "item_rank"
    )
    return top_items.select(*segment_cols, "item_rank", "item_name", *TOTALS)


def segment_preference_index(
    records: DataFrame, selection: Selection = DESSERTS
) -> DataFrame:
    """Compute each buyer segment's share of item units relative to its share of category units.

    An index above 1 means the segment favours the item. Returns are excluded, and the output
    has one row for every item and segment.
    """
    segments = list(
        product(selection.values("buyer_sex"), selection.values("buyer_age"))
    )
    selected = records.filter(
        selection.matches("buyer_sex", "buyer_age") & filled("item_name")
    )
    segment_aggs = [
        struct(
            lit(sex).alias("buyer_sex"),
            lit(age).alias("buyer_age"),
            sum_or_zero(
                "item_count", (col("buyer_sex") == sex) & (col("buyer_age") == age)
            ).alias("total_count"),
        )
        for sex, age in segments
    ]
    item_totals = (
        parse_and_drop_invalid(selected, "item_count")
        .filter(col("item_count") > 0)
        .groupBy("category", "item_name")
        .agg(
            F.sum("item_count").alias("item_units"), array(*segment_aggs).alias("cells")
        )
        .select("category", "item_name", "item_units", inline("cells"))
    )
    segment_cols = ["category", "buyer_sex", "buyer_age"]
    category_shares = item_totals.groupBy(*segment_cols).agg(
        (F.sum("total_count") / F.sum("item_units")).alias("category_share")
    )
    item_share = col("total_count") / col("item_units")
    return item_totals.join(category_shares, segment_cols).select(
        "category",
        "item_name",
        "buyer_sex",
        "buyer_age",
        "total_count",
        item_share.alias("item_share"),
        "category_share",
        ratio(item_share, "category_share").alias("preference_index"),
    )
