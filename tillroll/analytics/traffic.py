"""Store traffic by weekday and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, hour, weekday

from tillroll.functions import filled, sale_time, sum_or_zero, to_int
from tillroll.operators.records import parse_and_drop_invalid


def weekly_traffic(records: DataFrame) -> DataFrame:
    """Compute receipt counts and mean spend by location, weekday (1 is Monday) and hour.

    Each receipt is bucketed by its earliest valid timestamp, and the weekday is derived from that
    timestamp rather than the POS flag. `receipts_per_day` averages over all dates on that weekday
    with any sales at the location, so an hour without receipts on such a date counts as zero.
    """
    weekday_window = Window.partitionBy("store_location", "weekday")
    hourly_totals = (
        parse_and_drop_invalid(
            records.filter(filled("store_location", "receipt_id")), sold_at=sale_time()
        )
        .groupBy("store_location", "receipt_id")
        .agg(
            F.min("sold_at").alias("sold_at"),
            sum_or_zero(to_int("line_price")).alias("spend"),
        )
        .groupBy(
            "store_location",
            col("sold_at").cast("date").alias("sale_date"),
            hour("sold_at").alias("sale_hour"),
        )
        .agg(count("*").alias("receipts"), F.sum("spend").alias("spend"))
    )
    return (
        hourly_totals.withColumn("weekday", weekday("sale_date") + 1)
        .withColumn("day_no", dense_rank().over(weekday_window.orderBy("sale_date")))
        .withColumn("days", F.max("day_no").over(weekday_window))
        .groupBy("store_location", "weekday", "sale_hour")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            (F.sum("receipts") / F.max("days")).alias("receipts_per_day"),
            (F.sum("spend") / F.sum("receipts")).alias("mean_spend"),
        )
    )
