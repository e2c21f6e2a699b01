"""Streaming jobs that clean and monitor the receipt feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from tillroll.functions import (
    clean_line,
    sale_time,
    seconds_since_epoch,
    start_of_hour,
    to_int,
)
from tillroll.layout import FIELD_COUNT
from tillroll.operators.joins import fits_broadcast, salted_join
from tillroll.operators.records import evaluate_once, parse_records
from tillroll.scratch import cached
from tillroll.sinks.versioned import AppendTable, KeyedTable
from tillroll.streaming.job import StreamJob
from tillroll.streaming.messages import parse_complete_records


class CleanRecordsStream(StreamJob):
    """Appends each message once: cleaned to the `clean` table, or unchanged to `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "message_id bigint, accepted boolean, field_count int, out_line string"
        self.clean = AppendTable(spark, f"{path}/clean", schema)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_accepted = coalesce(col("field_count") >= FIELD_COUNT, lit(False))
        return parse_records(self.once_each(stream_df, "raw_line")).select(
            "message_id",
            is_accepted.alias("accepted"),
            "field_count",
            when(is_accepted, clean_line("raw_line"))
            .otherwise(col("raw_line"))
            .alias("out_line"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.clean.append(batch_df.filter("accepted"), batch_id)
            self.quarantine.append(batch_df.filter(~col("accepted")), batch_id)

    def read(self) -> DataFrame:
        return self.clean.read().union(self.quarantine.read())


class PriceAlertStream(StreamJob):
    """Emits one alert per line with a barcode missing from the catalog or an anomalous price.

    A price is anomalous if it cannot be parsed or deviates from the list price by more than
    `tolerance_percent`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: DataFrame,
        tolerance_percent: int = 25,
    ):
        super().__init__(spark, path)
        self._prices = catalog.select(
            "jan_code", "list_price", lit(True).alias("listed")
        )
        self._tolerance = tolerance_percent
        self.alerts = AppendTable(
            spark,
            f"{path}/alerts",
            "message_id bigint, jan_code string, unit_price int, list_price int, alert string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines = parse_complete_records(stream_df).select(
            "message_id", "sent_at", "jan_code", "unit_price"
        )
        parsed = evaluate_once(lines, unit_price=to_int("unit_price"))
        if fits_broadcast(self._prices):
            joined = parsed.join(broadcast(self._prices), "jan_code", "left")
        else:
            joined = salted_join(
                parsed, self._prices, "jan_code", spread_by="message_id"
            )
        scaled_price = col("unit_price").cast("bigint") * 100
        list_price = when(col("list_price") > 0, col("list_price").cast("bigint"))
        alert_type = (
            when(isnull("listed"), "unlisted")
            .when(isnull("unit_price"), "bad_price")
            .when(scaled_price < list_price * (100 - self._tolerance), "too_low")
            .when(scaled_price > list_price * (100 + self._tolerance), "too_high")
        )
        alerts = joined.withColumn("alert", alert_type).dropna(subset=["alert"])
        return self.once_each(alerts, "jan_code", "unit_price", "list_price", "alert")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class FeedHealthStream(StreamJob):
    """Tracks redeliveries, malformed lines and sale-to-send latency per hour of `sent_at`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, prompt_seconds: int = 300):
        super().__init__(spark, path)
        self._prompt_seconds = prompt_seconds
        self.hours = KeyedTable(
            spark,
            f"{path}/hours",
            "hour_start timestamp_ntz, deliveries bigint, messages bigint, incomplete bigint, "
            "bad_times bigint, delayed bigint, max_delay_seconds bigint",
            ["hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        annotated = evaluate_once(
            parse_records(stream_df), sold_at=sale_time()
        ).withColumns(
            {
                "complete": coalesce(col("field_count") >= FIELD_COUNT, lit(False)),
                "delay": seconds_since_epoch("sent_at")
                - seconds_since_epoch("sold_at"),
            }
        )
        messages = self.once_each(annotated, "complete", "delay")
        # Add a row with only `sent_at` for each input row to count deliveries before deduplication.
        combined = messages.unionByName(
            stream_df.select("sent_at"), allowMissingColumns=True
        )
        is_complete = col("complete")
        return combined.groupBy(start_of_hour("sent_at").alias("hour_start")).agg(
            count_if(isnull("message_id")).alias("deliveries"),
            count("message_id").alias("messages"),
            count_if(~is_complete).alias("incomplete"),
            count_if(is_complete & isnull("delay")).alias("bad_times"),
            count_if(is_complete & (col("delay") > self._prompt_seconds)).alias(
                "delayed"
            ),
            F.max(when(is_complete, col("delay"))).alias("max_delay_seconds"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()
