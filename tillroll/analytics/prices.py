"""Prices, discounts and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    least,
    log,
    min_by,
    regr_sxx,
    regr_sxy,
    struct,
    trunc,
    when,
)

from tillroll.functions import filled, ratio, sale_date, sale_time, sum_or_zero, to_int
from tillroll.operators.joins import as_of_join
from tillroll.operators.records import MEASURES, parse_and_drop_invalid
from tillroll.scratch import materialize

SECONDS_PER_DAY = 24 * 60 * 60

_SLOPE_EPSILON = 1e-9


def discounts_and_returns(records: DataFrame) -> DataFrame:
    """Reconcile each item's gross sales (unit price times units) with its net revenue.

    `total_price = gross_price - markdown + surcharge - refunded_price`. A single product of
    price and units can take 62 bits, so the first three terms are summed as decimals to avoid
    overflow.
    """
    is_sale = col("item_count") >= 0
    gross = col("unit_price").cast("bigint") * col("item_count")
    paid = col("line_price").cast("bigint")

    def sum_as_decimal(amount: Column, condition: Column) -> Column:
        return sum_or_zero(amount.cast("decimal(28)"), condition)

    return (
        parse_and_drop_invalid(records, "unit_price", *MEASURES)
        .groupBy("category", "item_name")
        .agg(
            sum_as_decimal(gross, is_sale).alias("gross_price"),
            sum_as_decimal(gross - paid, is_sale & (gross > paid)).alias("markdown"),
            sum_as_decimal(paid - gross, is_sale & (paid > gross)).alias("surcharge"),
            (-sum_or_zero("item_count", ~is_sale)).alias("returned_count"),
            (-sum_or_zero(paid, ~is_sale)).alias("refunded_price"),
            F.sum(paid).alias("total_price"),
        )
    )


def match_returns_to_sales(records: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Match each return to the latest sale with the same location, barcode, quantity and amount.

    The sale columns are null for returns with no match in the preceding `lookback_days`.
    """
    valid_records = records.filter(filled("receipt_id", "store_location", "jan_code"))
    # Negative counts always start with a minus sign, and this predicate is pushed down to the scan.
    return_candidates = valid_records.filter(
        col("item_count").cast("string").startswith("-")
    )
    returns = materialize(
        parse_and_drop_invalid(return_candidates, *MEASURES, returned_at=sale_time())
        .filter(col("item_count") < 0)
        .select("receipt_id", "store_location", "jan_code", "returned_at", *MEASURES)
    )
    sales = (
        parse_and_drop_invalid(valid_records, *MEASURES, sold_at=sale_time())
        .filter(col("item_count") > 0)
        .select(
            "store_location",
            "jan_code",
            *[(-col(name).cast("bigint")).alias(name) for name in MEASURES],
            "sold_at",
            col("receipt_id").alias("sale_receipt_id"),
        )
    )
    matched = as_of_join(
        returns,
        sales,
        on=["store_location", "jan_code", *MEASURES],
        probe_time="returned_at",
        event_time="sold_at",
        tolerance_seconds=lookback_days * SECONDS_PER_DAY,
    )
    return matched.select(*returns.columns, "sale_receipt_id", "sold_at")


def price_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per barcode and constant-price period.

    The daily price is the mode across that day's rows, with ties going to the lowest price. Days
    without sales do not end a period, and `valid_to` is null for the latest period.
    """
    return _price_periods(records).select(
        "jan_code", "valid_from", "valid_to", "unit_price", "days_seen"
    )


def offer_uplift(
    records: DataFrame,
    min_discount_pct: int = 5,
    max_days: int = 28,
    min_selling_days: int = 3,
) -> DataFrame:
    """Compute the ratio of daily units during each offer to those in the previous price period.

    An offer is a `price_history` period that lowers the price by at least `min_discount_pct` and
    ends with a price increase within `max_days`. Both periods need at least `min_selling_days`,
    which filters out data entry errors and rates based on a single sale. Units are net of returns.
    """
    date_window = Window.partitionBy("jan_code").orderBy("valid_from")
    period_days = datediff("valid_to", "valid_from")
    price, regular_price = (
        col(name).cast("bigint") for name in ("unit_price", "regular_price")
    )
    return (
        _price_periods(records)
        .withColumn("daily_count", col("units") / period_days)
        .withColumns(
            {
                "regular_price": lag("unit_price").over(date_window),
                "regular_daily_count": lag("daily_count").over(date_window),
                "regular_days_seen": lag("days_seen").over(date_window),
                "next_price": lead("unit_price").over(date_window),
            }
        )
        .filter((price > 0) & (100 * price <= (100 - min_discount_pct) * regular_price))
        .filter((col("next_price") > price) & (period_days <= max_days))
        .filter(least("days_seen", "regular_days_seen") >= min_selling_days)
        .select(
            "jan_code",
            col("valid_from").alias("offer_start"),
            period_days.alias("offer_days"),
            "regular_price",
            col("unit_price").alias("offer_price"),
            "regular_daily_count",
            col("daily_count").alias("offer_daily_count"),
            ratio("daily_count", "regular_daily_count").alias("uplift"),
        )
    )


def price_elasticity(records: DataFrame) -> DataFrame:
    """Estimate the slope of log weekly units on log price per category, with barcode fixed effects.

    With one intercept per barcode, the OLS slope is the pooled within-barcode covariance divided
    by the pooled variance, so three aggregations replace a model fit. The weekly price is the
    minimum for that week. Barcodes with no price variation are excluded.
    """
    sales = parse_and_drop_invalid(
        records.filter(filled("category", "jan_code")),
        "unit_price",
        "item_count",
        sale_date=sale_date(),
    ).filter((col("unit_price") > 0) & (col("item_count") > 0))
    weekly_sales = sales.groupBy(
        "category", "jan_code", trunc("sale_date", "week")
    ).agg(F.sum("item_count").alias("units"), F.min("unit_price").alias("price"))
    product_stats = weekly_sales.groupBy("category", "jan_code").agg(
        count("*").alias("weeks"),
        regr_sxy(log("units"), log("price")).alias("covariation"),
        regr_sxx(log("units"), log("price")).alias("variation"),
        (F.min("price") < F.max("price")).alias("repriced"),
    )
    slope = F.sum("covariation") / F.sum("variation")
    return (
        product_stats.filter("repriced")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("weeks").alias("observations"),
            when(F.abs(slope) <= _SLOPE_EPSILON, 0.0)
            .otherwise(slope)
            .alias("elasticity"),
        )
    )


def _price_periods(records: DataFrame) -> DataFrame:
    """Build `price_history` with `units` per period. Windows contain at most one row per day."""
    date_window = Window.partitionBy("jan_code").orderBy("sale_date")
    modal_price = min_by("unit_price", struct(-col("rows"), "unit_price"))
    price_changed = ~col("unit_price").eqNullSafe(lag("unit_price").over(date_window))
    next_start = lead("valid_from").over(
        Window.partitionBy("jan_code").orderBy("valid_from")
    )
    return (
        parse_and_drop_invalid(
            records.filter(filled("jan_code")), "unit_price", sale_date=sale_date()
        )
        .groupBy("jan_code", "sale_date", "unit_price")
        .agg(count("*").alias("rows"), sum_or_zero(to_int("item_count")).alias("units"))
        .groupBy("jan_code", "sale_date")
        .agg(modal_price.alias("unit_price"), F.sum("units").alias("units"))
        .withColumn("changes", price_changed)
        .withColumn("period", count_if("changes").over(date_window))
        .groupBy("jan_code", "period", "unit_price")
        .agg(
            F.min("sale_date").alias("valid_from"),
            count("*").cast("int").alias("days_seen"),
            F.sum("units").alias("units"),
        )
        .withColumn("valid_to", next_start)
    )
