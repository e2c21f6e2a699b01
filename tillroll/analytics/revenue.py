"""Drivers of category revenue change: price, volume, assortment and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillroll.functions import filled, ratio, sale_date, sum_or_zero
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.records import MEASURES, parse_and_drop_invalid
from tillroll.operators.resends import get_latest_resends, parse_resent_records
from tillroll.scratch import materialize


def category_price_index(records: DataFrame, max_price_ratio: int = 4) -> DataFrame:
    """Compute a chained monthly Törnqvist price index per category (first month = 100).

    Consecutive months are compared only on barcodes sold in both, so a more expensive assortment
    is not mistaken for inflation. A barcode's monthly price is the mode across its rows, with ties
    going to the lowest price. Changes by more than a factor of `max_price_ratio` are excluded as
    data entry errors. A month with no matched barcodes has a null `month_change` and carries the
    index forward.
    """
    product_keys = ("category", "jan_code")
    sales = parse_and_drop_invalid(
        records.filter(filled(*product_keys)),
        "unit_price",
        "line_price",
        sale_date=sale_date(),
    ).filter((col("unit_price") > 0) & (col("line_price") > 0))
    modal_price = min_by("unit_price", struct(-col("rows"), "unit_price")).cast(
        "bigint"
    )
    month_window = Window.partitionBy(*product_keys).orderBy("month_start")
    monthly_sales = (
        sales.groupBy(
            *product_keys,
            trunc("sale_date", "month").alias("month_start"),
            "unit_price"
        )
        .agg(count("*").alias("rows"), F.sum("line_price").alias("revenue"))
        .groupBy(*product_keys, "month_start")
        .agg(modal_price.alias("price"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "before", lag(struct("month_start", "price", "revenue")).over(month_window)
        )
    )
    is_matched = (add_months("before.month_start", 1) == col("month_start")) & (
        greatest("price", "before.price")
        <= max_price_ratio * least("price", "before.price")
    )

    def mean_log_change(weight_col: str) -> Column:
        weight = when(is_matched, col(weight_col))
        return F.sum(weight * log(col("price") / col("before.price"))) / F.sum(weight)

    cumulative_window = Window.partitionBy("category").orderBy("month_start")
    return (
        monthly_sales.groupBy("category", "month_start")
        .agg(
            count_if(is_matched).alias("matched_products"),
            (
                (mean_log_change("revenue") + mean_log_change("before.revenue")) / 2
            ).alias("link"),
        )
        .withColumn("month_change", expm1("link"))
        .withColumn(
            "price_index", 100 * exp(zeroifnull(F.sum("link").over(cumulative_window)))
        )
        .drop("link")
    )


def yearly_revenue_bridge(records: DataFrame) -> DataFrame:
    """Build a year-over-year revenue bridge per category, excluding returns.

    `total_price = previous_price + launched - discontinued + volume_effect + price_effect`. For
    barcodes sold in both years, the volume effect is the change in units valued at the prior
    year's mean price, and the price effect is the remainder. A year is reported only if the
    category has sales in both that year and the prior year.
    """
    sales = parse_and_drop_invalid(
        records.filter(filled("category", "jan_code")), *MEASURES, sale_date=sale_date()
    ).filter(col("item_count") > 0)
    is_prior_year = col("years_back") == 1
    yearly_sales = (
        sales.groupBy("category", "jan_code", year("sale_date").alias("year"))
        .agg(F.sum("item_count").alias("units"), F.sum("line_price").alias("revenue"))
        .withColumn("years_back", explode(lit([0, 1])))
        .groupBy(
            "category", "jan_code", (col("year") + col("years_back")).alias("sale_year")
        )
        .agg(
            sum_or_zero("units", is_prior_year).alias("units_before"),
            sum_or_zero("revenue", is_prior_year).alias("revenue_before"),
            sum_or_zero("units", ~is_prior_year).alias("units"),
            sum_or_zero("revenue", ~is_prior_year).alias("revenue"),
        )
    )
    has_prior_sales = col("units_before") > 0
    has_sales = col("units") > 0
    revenue_at_prior_price = when(
        has_sales, col("units") * ratio("revenue_before", "units_before")
    )
    return (
        yearly_sales.groupBy("category", "sale_year")
        .agg(
            (bool_or(has_prior_sales) & bool_or(has_sales)).alias("has_both_years"),
            F.sum("revenue_before").alias("previous_price"),
            sum_or_zero("revenue", ~has_prior_sales).alias("launched"),
            sum_or_zero("revenue_before", ~has_sales).alias("discontinued"),
            sum_or_zero(revenue_at_prior_price - col("revenue_before")).alias(
                "volume_effect"
            ),
            sum_or_zero(col("revenue") - revenue_at_prior_price).alias("price_effect"),
            F.sum("revenue").alias("total_price"),
        )
        .filter("has_both_years")
        .drop("has_both_years")
    )


def resend_restatement(records: DataFrame, resends: DataFrame) -> DataFrame:
    """Compute how merging the resends would change each category's monthly sales.

    Sales without a valid date are grouped under a null month so that the net totals are complete.
    """
    latest_resends = materialize(get_latest_resends(resends))
    resent_ids = broadcast_if_small(latest_resends.select("receipt_id"))
    removed = records.join(resent_ids, "receipt_id", "left_semi").withColumn(
        "is_new", lit(False)
    )
    added = parse_resent_records(latest_resends).withColumn("is_new", lit(True))
    is_new = col("is_new")

    def net_change(measure: str) -> Column:
        return sum_or_zero(measure, is_new) - sum_or_zero(measure, ~is_new)

    changes = removed.unionByName(added, allowMissingColumns=True).filter(
        filled("category")
    )
    return (
        parse_and_drop_invalid(changes, *MEASURES)
        .groupBy("category", trunc(sale_date(), "month").alias("month_start"))
        .agg(
            count_if(~is_new).alias("removed_rows"),
            count_if(is_new).alias("added_rows"),
            net_change("item_count").alias("net_count"),
            net_change("line_price").alias("net_price"),
        )
    )
