"""Product lifecycle analytics per barcode: launches and stockouts. Returns are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    inline,
    lead,
    lit,
    struct,
    unix_date,
)

from tillroll.functions import filled, sale_date, sum_or_zero
from tillroll.operators.records import parse_and_drop_invalid
from tillroll.scratch import materialize


def daily_barcode_units(records: DataFrame) -> DataFrame:
    """Aggregate `units` to one row per barcode and `sale_date`, limiting skew from best sellers."""
    return (
        parse_and_drop_invalid(
            records.filter(filled("jan_code")), "item_count", sale_date=sale_date()
        )
        .filter(col("item_count") > 0)
        .groupBy("jan_code", "sale_date")
        .agg(F.sum("item_count").alias("units"))
    )


def item_launch_curves(
    records: DataFrame, num_weeks: int = 8, burn_in_days: int = 28
) -> DataFrame:
    """Compute weekly units for each new barcode from its first sale, for complete weeks only.

    A barcode is new if it has no sales in the first `burn_in_days` of the dataset.
    """
    daily_units = materialize(daily_barcode_units(records))
    min_date, max_date = (
        daily_units.agg(fn("sale_date")).scalar() for fn in (F.min, F.max)
    )
    week_no = floor(datediff("sale_date", "launch_date") / 7) + 1
    curve = [
        struct(
            lit(week).alias("week_no"),
            sum_or_zero("units", week_no == week).alias("total_count"),
            sum_or_zero("units", week_no <= week).alias("cumulative_count"),
        )
        for week in range(1, num_weeks + 1)
    ]
    return (
        daily_units.withColumn(
            "launch_date", F.min("sale_date").over(Window.partitionBy("jan_code"))
        )
        .filter(datediff("launch_date", min_date) >= burn_in_days)
        .groupBy("jan_code", "launch_date")
        .agg(
            array(*curve).alias("curve"),
            sum_or_zero("units", week_no == 1).alias("first_week"),
        )
        .select("jan_code", "launch_date", "first_week", inline("curve"))
        .filter(date_add("launch_date", 7 * col("week_no") - 1) <= max_date)
        .select(
            "jan_code",
            "week_no",
            "launch_date",
            "total_count",
            "cumulative_count",
            (col("total_count") / col("first_week")).alias("first_week_ratio"),
        )
    )


def item_sales_gaps(
    records: DataFrame,
    min_gap_days: int = 7,
    min_selling_days: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Detect likely stockouts: gaps in the sales of a barcode that had been selling regularly.

    `lost_units` is extrapolated from the average daily units in the `lookback_days` before the gap.
    """
    date_window = Window.partitionBy("jan_code").orderBy("day")
    lookback_window = date_window.rangeBetween(1 - lookback_days, 0)
    gap_days = datediff("next_sold", "sale_date") - 1
    return (
        daily_barcode_units(records)
        .withColumn("day", unix_date("sale_date"))
        .withColumns(
            {
                "next_sold": lead("sale_date").over(date_window),
                "prior_days": count("*").over(lookback_window).cast("int"),
                "prior_units": F.sum("units").over(lookback_window).cast("double"),
            }
        )
        .filter((gap_days >= min_gap_days) & (col("prior_days") >= min_selling_days))
        .select(
            "jan_code",
            col("sale_date").alias("last_sold"),
            "next_sold",
            gap_days.alias("gap_days"),
            "prior_days",
            (col("prior_units") * gap_days / lookback_days).alias("lost_units"),
        )
    )
