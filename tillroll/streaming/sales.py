"""Streaming sales aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, make_dt_interval, when
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions import filled, sale_time, start_of_hour, sum_or_zero
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.records import MEASURES, parse_and_drop_invalid
from tillroll.operators.reports import sales_totals
from tillroll.operators.suite import (
    SUITE_KEYS,
    list_suite_slices,
    with_named_dimensions,
)
from tillroll.plans.suite import ALL_BUYERS, tally_suite, write_suite
from tillroll.scratch import cached
from tillroll.sinks.versioned import AppendTable, KeyedTable
from tillroll.streaming.job import StreamJob
from tillroll.streaming.messages import parse_complete_records

_TOTALS_SCHEMA = "total_count bigint, total_price bigint"


class ReportSuiteStream(StreamJob):
    """Updates the five reports incrementally as receipt text files arrive in a directory.

    Invalid lines go to the `rejected` table. If `publish_to` is set, the report directories
    under it are also overwritten after each batch.
    """

    source = "receipt_text"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selection: Selection = DESSERTS,
        publish_to: str | None = None,
    ):
        super().__init__(spark, path)
        self._selection = selection
        self._publish_to = publish_to
        key_schema = ", ".join(f"{name} string" for name in SUITE_KEYS)
        self.totals = KeyedTable(
            spark, f"{path}/totals", f"{key_schema}, {_TOTALS_SCHEMA}", SUITE_KEYS
        )
        self.rejected = AppendTable(
            spark,
            f"{path}/rejected",
            "file_name string, file_path string, raw_line string, reject_reason string, "
            "copies bigint",
        )

    def open(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.schema("raw_line string").text(inbox)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("_metadata.file_path", "raw_line")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with tally_suite(batch_df, self._selection) as result:
            self.rejected.append(result.rejected, batch_id)
            batch_totals = result.totals.fillna(
                {"buyer_flag": ALL_BUYERS, "time_value": ""}
            )
            self.totals.accumulate(batch_totals, batch_id)
        if self._publish_to:
            write_suite(
                self.totals.read(), self._publish_to, list_suite_slices(self._selection)
            )

    def read(self) -> DataFrame:
        return with_named_dimensions(self.totals.read())


class ItemSalesStream(StreamJob):
    """Aggregates units and revenue per item. Each batch upserts only the items it changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, selection: Selection = DESSERTS):
        super().__init__(spark, path)
        self._selection = selection
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"category string, item_name string, {_TOTALS_SCHEMA}, last_sent_at timestamp_ntz",
            ["category", "item_name"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales = parse_and_drop_invalid(
            parse_complete_records(stream_df, self._selection), *MEASURES
        )
        return (
            self.once_each(sales, *self.totals.key, *MEASURES)
            .groupBy(*self.totals.key)
            .agg(*sales_totals(), F.max("sent_at").alias("last_sent_at"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class HourlySalesStream(StreamJob):
    """Aggregates sales by category and hour of sale.

    A line sent more than `grace_hours` after its sale counts only towards `late_lines` and goes
    to the `late` table. Lateness depends on `sent_at` and `sold_at`, not on processing time.
    """

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 2):
        super().__init__(spark, path)
        self._grace_hours = grace_hours
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"category string, hour_start timestamp_ntz, line_count bigint, {_TOTALS_SCHEMA}, "
            "late_lines bigint",
            ["hour_start", "category"],
        )
        self.late = AppendTable(
            spark,
            f"{path}/late",
            "message_id bigint, sent_at timestamp_ntz, sold_at timestamp_ntz, raw_line string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deadline = col("sold_at") + make_dt_interval(hours=lit(self._grace_hours))
        sales = (
            parse_and_drop_invalid(
                parse_complete_records(stream_df), *MEASURES, sold_at=sale_time()
            )
            .withColumn("is_late", col("sent_at") > deadline)
            .withColumn("raw_line", when(col("is_late"), col("raw_line")))
        )
        return self.once_each(
            sales, "category", *MEASURES, "sold_at", "is_late", "raw_line"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = ~col("is_late")
        with cached(batch_df):
            self.late.append(batch_df.filter("is_late"), batch_id)
            hourly_totals = batch_df.groupBy(
                "category", start_of_hour("sold_at").alias("hour_start")
            ).agg(
                count_if(is_on_time).alias("line_count"),
                sum_or_zero("item_count", is_on_time).alias("total_count"),
                sum_or_zero("line_price", is_on_time).alias("total_price"),
                count_if("is_late").alias("late_lines"),
            )
            self.totals.accumulate(hourly_totals, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class TrendingItemsStream(StreamJob):
    """Ranks each category's top items by units sold, over sliding windows of sale time.

    Each batch recomputes only the leaderboards whose items it changed. These are replaced in
    full, which removes items that have dropped out of the top N.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selection: Selection = DESSERTS,
        places: int = 5,
        window: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, path)
        self._selection = selection
        self._places = places
        self._window = (window, slide)
        leaderboard_key = ["window_start", "category"]
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            "window_start timestamp_ntz, category string, item_name string, total_count bigint",
            [*leaderboard_key, "item_name"],
            lookup_by=leaderboard_key,
        )
        self.boards = KeyedTable(
            spark,
            f"{path}/boards",
            "window_start timestamp_ntz, category string, item_rank int, item_name string, "
            "total_count bigint",
            leaderboard_key,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        named_items = parse_complete_records(stream_df, self._selection).filter(
            filled("item_name")
        )
        sales = parse_and_drop_invalid(named_items, "item_count", sold_at=sale_time())
        return (
            self.once_each(sales, "category", "item_name", "item_count", "sold_at")
            .groupBy(F.window("sold_at", *self._window), "category", "item_name")
            .agg(F.sum("item_count").alias("total_count"))
            .withColumn("window_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.totals.upsert(batch_df, batch_id)
            candidates = self.totals.lookup(batch_df.select(self.boards.key).distinct())
            order_by = [desc("total_count"), "item_name"]
            top_items = top_n_per_group(
                candidates, self.boards.key, order_by, self._places, "item_rank"
            )
            self.boards.upsert(top_items, batch_id)

    def read(self) -> DataFrame:
        """Return the ranked items with a positive unit count.

        Non-positive rows are stored too, so that product returns can empty a leaderboard.
        """
        return self.boards.read().filter(col("total_count") > 0)
