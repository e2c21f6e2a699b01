"""Forecast daily unit sales per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from tillroll.analytics.categories import daily_units
from tillroll.functions import sum_or_zero
from tillroll.scratch import materialize

LEVEL_DAYS = 56
# 52 weeks, so that year-over-year comparisons fall on the same day of the week.
YEAR_DAYS = 364
# Added to a ratio's numerator and denominator to shrink factors towards 1 for low-volume categories.
PRIOR_UNITS = 30.0
# Exponent that damps the seasonal factor, since it is estimated from a single year.
SEASON_DAMPING = 0.5


def daily_demand_forecast(
    records: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Forecast `days` days from `first_day` using earlier sales, and include the actuals.

    The forecast is the product of the recent daily level, a day-of-week factor and a seasonal
    factor from the same weeks last year. The seasonal factor is weighted by the fraction of days
    with sales in its baseline period, so a launch is not mistaken for seasonality. Each category
    is forecast independently. All components are sums, so one aggregation fits every category.
    """
    daily = materialize(daily_units(records).withColumn("day", _days_since(first_day)))
    # Each window partition holds only one row per day.
    history = daily.filter(col("day") < 0).withColumn(
        "age", -F.min("day").over(Window.partitionBy("category"))
    )
    history_days = F.max("age")

    def in_period(start: int, length: int) -> Column:
        return col("day").between(start, start + length - 1)

    def sum_units(condition: Column | None = None) -> Column:
        return greatest(sum_or_zero("total_count", condition), lit(0))

    def level_before(day: int) -> Column:
        days_on_sale = greatest(least(history_days + day, lit(LEVEL_DAYS)), lit(1))
        return sum_units(in_period(day - LEVEL_DAYS, LEVEL_DAYS)) / days_on_sale

    def smoothed_ratio(observed: Column, expected: Column) -> Column:
        return (observed + PRIOR_UNITS) / (expected + PRIOR_UNITS)

    def weekday_factor(offset: int) -> Column:
        num_days = floor((history_days + offset) / 7)
        return smoothed_ratio(
            sum_units(pmod("day", 7) == offset), sum_units() / history_days * num_days
        )

    season_days = min(days, YEAR_DAYS)
    seasonality = smoothed_ratio(
        sum_units(in_period(-YEAR_DAYS, season_days)),
        level_before(-YEAR_DAYS) * season_days,
    )
    coverage = count_if(in_period(-YEAR_DAYS - LEVEL_DAYS, LEVEL_DAYS)) / LEVEL_DAYS
    level = level_before(0) * seasonality ** (SEASON_DAMPING * coverage)
    weekday_forecasts = [level * weekday_factor(offset) for offset in range(7)]
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days - 1)))
    return (
        history.groupBy("category")
        .agg(array(*weekday_forecasts).alias("week"))
        .withColumn("sale_date", explode(horizon))
        .join(
            daily.filter(col("day").between(0, days - 1)),
            ["category", "sale_date"],
            "left",
        )
        .select(
            "category",
            "sale_date",
            coalesce("total_count", lit(0)).alias("actual_count"),
            get("week", _days_since(first_day) % 7).alias("forecast_count"),
        )
    )


def _days_since(first_day: date) -> Column:
    return datediff("sale_date", lit(first_day))
