"""Time-series analyses of category sales.

Sales are pre-aggregated by day, month or quarter, so a window holds at most one row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    isnull,
    lead,
    lit,
    month,
    posexplode,
    rank,
    sequence,
    sqrt,
    trunc,
    when,
)

from tillroll.functions import (
    filled,
    null_if_empty,
    ratio,
    sale_date,
    sum_or_zero,
    to_int,
)
from tillroll.operators.records import parse_and_drop_invalid
from tillroll.scratch import materialize


def filter_dated_sales(records: DataFrame, measure: str) -> DataFrame:
    """Return the records with a category, a valid `sale_date` and a parseable `measure`."""
    return parse_and_drop_invalid(
        records.filter(filled("category")), measure, sale_date=sale_date()
    )


def daily_units(records: DataFrame) -> DataFrame:
    """Return `total_count` per category and `sale_date`, for days with sales."""
    return (
        filter_dated_sales(records, "item_count")
        .groupBy("category", "sale_date")
        .agg(F.sum("item_count").alias("total_count"))
    )


def holiday_uplift(records: DataFrame) -> DataFrame:
    """Compare mean daily revenue on holidays and working days, per location and category.

    POS terminals report conflicting holiday flags, so each date is classified by majority vote
    over all its rows. The means cover all dates in the data, so a day without sales counts as zero.
    """
    holiday_vote = when(col("is_holiday") == "1", 1).when(col("is_holiday") == "0", -1)
    daily_sales = materialize(
        parse_and_drop_invalid(records, sale_date=sale_date())
        .groupBy("sale_date", "store_location", "category")
        .agg(
            sum_or_zero(holiday_vote).alias("votes"),
            F.sum(to_int("line_price")).alias("revenue"),
        )
    )
    calendar = daily_sales.groupBy("sale_date").agg(
        (F.sum("votes") > 0).alias("holiday")
    )

    def daily_mean(day_filter: Column) -> Column:
        num_days = calendar.agg(count_if(day_filter)).scalar()
        return ratio(sum_or_zero("revenue", day_filter), num_days)

    return (
        daily_sales.filter(
            filled("store_location", "category") & col("revenue").isNotNull()
        )
        .join(calendar, "sale_date")
        .groupBy("store_location", "category")
        .agg(
            daily_mean(col("holiday")).alias("holiday_mean"),
            daily_mean(~col("holiday")).alias("workday_mean"),
        )
        .withColumn("uplift", ratio("holiday_mean", "workday_mean"))
    )


def maker_share(records: DataFrame) -> DataFrame:
    """Compute each maker's revenue share and rank per category and quarter.

    Sales without a maker count towards the total, under a null maker that is not ranked.
    """
    quarter_window = Window.partitionBy("category", "quarter_start")
    revenue_rank = rank().over(
        quarter_window.orderBy(isnull("maker"), desc("total_price"))
    )
    return (
        filter_dated_sales(records, "line_price")
        .groupBy(
            "category",
            trunc("sale_date", "quarter").alias("quarter_start"),
            null_if_empty("maker").alias("maker"),
        )
        .agg(F.sum("line_price").alias("total_price"))
        .withColumn(
            "revenue_share",
            ratio("total_price", F.sum("total_price").over(quarter_window)),
        )
        .withColumn("maker_rank", when(col("maker").isNotNull(), revenue_rank))
    )


def monthly_category_growth(records: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue, with month-over-month and year-over-year growth.

    Growth is null when the calendar month being compared against has no positive revenue.
    """
    year = F.year("month_start")
    month_window = Window.partitionBy("category").orderBy(
        year * 12 + month("month_start")
    )
    ytd_window = Window.partitionBy("category", year).orderBy("month_start")

    def growth_rate(lag_months: int) -> Column:
        prior_total = F.max("total_price").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(col("total_price") - prior_total, prior_total)

    monthly_sales = (
        filter_dated_sales(records, "line_price")
        .groupBy("category", trunc("sale_date", "month").alias("month_start"))
        .agg(F.sum("line_price").alias("total_price"))
    )
    return (
        monthly_sales.withColumns(
            {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
        )
        .withColumn("year_to_date", F.sum("total_price").over(ytd_window))
        .select(*monthly_sales.columns, "year_to_date", "month_growth", "year_growth")
    )


def daily_sales_spikes(
    records: DataFrame, window_days: int = 28, num_std: int = 3
) -> DataFrame:
    """Flag days whose units exceed the trailing mean by more than `num_std` standard deviations.

    The baseline covers the previous `window_days` days, and days without sales are zero-filled.
    The comparison uses integer arithmetic, scaled by `window_days`, so rounding errors cannot
    misclassify a borderline day.
    """
    date_window = Window.partitionBy("category").orderBy("sale_date")
    gap_end_date = coalesce(
        date_sub(lead("sale_date").over(date_window), 1), "sale_date"
    )
    gap_filled = (
        daily_units(records)
        .withColumn("span", sequence("sale_date", gap_end_date))
        .select(
            "category", "total_count", posexplode("span").alias("offset", "sale_date")
        )
        .withColumn(
            "total_count", when(col("offset") == 0, col("total_count")).otherwise(0)
        )
    )
    baseline = date_window.rowsBetween(-window_days, -1)
    units = col("total_count").cast("decimal(19)")
    total = when(
        count("*").over(baseline) == window_days, F.sum("total_count").over(baseline)
    )
    moments = gap_filled.withColumns(
        {
            "total": total.cast("decimal(19)"),
            "squares": F.sum(units * units).over(baseline),
        }
    )
    deviation = units * window_days - col("total")
    variance = col("squares") * window_days - col("total") * col("total")
    is_spike = (deviation > 0) & (deviation * deviation > variance * num_std**2)
    return moments.select(
        "category",
        "sale_date",
        "total_count",
        (col("total").cast("double") / window_days).alias("baseline_mean"),
        (sqrt(variance) / window_days).alias("baseline_sd"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )
