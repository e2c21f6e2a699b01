"""Streaming jobs that build receipt totals from individual lines and from corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    split,
    struct,
)

from tillroll.functions import filled, is_complete, seconds_since_epoch, to_int
from tillroll.layout import FIELDS
from tillroll.operators.records import MEASURES, evaluate_once, parse_and_drop_invalid
from tillroll.operators.reports import TOTALS, sales_totals
from tillroll.operators.resends import is_usable_resend
from tillroll.scratch import cached
from tillroll.sinks.versioned import KeyedTable
from tillroll.streaming.job import StreamJob
from tillroll.streaming.messages import parse_complete_records

_TOTALS_SCHEMA = "line_count bigint, total_count bigint, total_price bigint"


class ReceiptTotalsStream(StreamJob):
    """Aggregates each receipt's lines into sessions, split by gaps longer than `gap_minutes`.

    Spark's session windows require a watermark and would drop late data. Instead, each batch is
    merged with its receipts' existing sessions in the `bursts` table, so a late line can still
    extend a session or merge two into one.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self._gap_minutes = gap_minutes
        self.bursts = KeyedTable(
            spark,
            f"{path}/bursts",
            f"receipt_id string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, {_TOTALS_SCHEMA}",
            ["receipt_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales = parse_and_drop_invalid(
            parse_complete_records(stream_df).filter(filled("receipt_id")), *MEASURES
        )
        return self.once_each(sales, "receipt_id", *MEASURES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Lines in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even the largest receipt to two rows per hour with the default gap.
        time_bucket = floor(seconds_since_epoch("sent_at") / (60 * self._gap_minutes))
        partial_sessions = batch_df.groupBy("receipt_id", time_bucket).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("line_count"),
            *sales_totals(),
        )
        with cached(partial_sessions.select(self.bursts.columns)) as new_sessions:
            existing_sessions = self.bursts.lookup(new_sessions.select("receipt_id"))
            self.bursts.upsert(
                self._merge(new_sessions.union(existing_sessions)), batch_id
            )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("receipt_id").orderBy("first_sent_at")
        previous_end = F.max("last_sent_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_expiry = previous_end + make_dt_interval(mins=lit(self._gap_minutes))
        return (
            partial_sessions.withColumn("opens", col("first_sent_at") > session_expiry)
            .withColumn("burst", count_if("opens").over(window))
            .groupBy("receipt_id", "burst")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                *[F.sum(name).alias(name) for name in ("line_count", *TOTALS)],
            )
        )


class ReceiptUpsertStream(StreamJob):
    """Upserts the latest totals and the version count of each corrected receipt."""

    source = "receipt_resends"
    message_key = "resend_id"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.receipts = KeyedTable(
            spark,
            f"{path}/receipts",
            "receipt_id string, resend_id bigint, sent_at timestamp_ntz, version_count bigint, "
            f"voided boolean, {_TOTALS_SCHEMA}",
            ["receipt_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        complete_lines = F.filter("raw_lines", is_complete)
        parsed_lines = F.transform(
            F.transform(complete_lines, lambda line: split(line, ",")), _parse_measures
        )
        receipt_version = struct(
            "sent_at",
            "resend_id",
            (array_size("lines") == 0).alias("voided"),
            array_size("lines").cast("bigint").alias("line_count"),
            *[
                _sum_measure(measure).alias(total)
                for measure, total in zip(MEASURES, TOTALS)
            ],
        )
        resends = evaluate_once(
            stream_df.filter(is_usable_resend()), lines=parsed_lines
        )
        return (
            self.once_each(resends, "receipt_id", receipt_version.alias("version"))
            .groupBy("receipt_id")
            .agg(F.max("version").alias("latest"), count("*").alias("version_count"))
            .select("receipt_id", "version_count", "latest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receipts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.receipts.read()


def _parse_measures(fields: Column) -> Column:
    return struct(
        *[to_int(fields[FIELDS.index(name)]).alias(name) for name in MEASURES]
    )


def _sum_measure(measure: str) -> Column:
    """Sum a measure over the `lines` array, skipping lines where either measure is null."""
    valid_lines = F.filter(
        "lines",
        lambda line: line["item_count"].isNotNull() & line["line_price"].isNotNull(),
    )
    zero = lit(0).cast("bigint")
    return aggregate(valid_lines, zero, lambda acc, line: acc + line[measure])
