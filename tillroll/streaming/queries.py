"""Queries that replay historical data through each streaming job, with a restart halfway."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.scratch import create_scratch_folder
from tillroll.sources.tables import read_table
from tillroll.streaming.job import StreamJob
from tillroll.streaming.monitoring import (
    CleanRecordsStream,
    FeedHealthStream,
    PriceAlertStream,
)
from tillroll.streaming.receipts import ReceiptTotalsStream, ReceiptUpsertStream
from tillroll.streaming.replay import replay
from tillroll.streaming.sales import (
    HourlySalesStream,
    ItemSalesStream,
    ReportSuiteStream,
    TrendingItemsStream,
)


def stream_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five reports incrementally as receipt files arrive."""
    return _replay_source_table(
        ReportSuiteStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of units and revenue per dessert item."""
    return _replay_source_table(
        ItemSalesStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and hour, counting late lines separately."""
    return _replay_source_table(
        HourlySalesStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per dessert category in 24-hour windows sliding every six hours."""
    return _replay_source_table(
        TrendingItemsStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed messages and either clean or quarantine each one."""
    return _replay_source_table(
        CleanRecordsStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for unlisted barcodes and prices far from the catalog's list price."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return _replay_source_table(
        PriceAlertStream(spark, create_scratch_folder(spark), catalog), data_dir
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed metrics for redeliveries, malformed lines and latency."""
    return _replay_source_table(
        FeedHealthStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each receipt's lines into sessions with a 30-minute inactivity gap."""
    return _replay_source_table(
        ReceiptTotalsStream(spark, create_scratch_folder(spark)), data_dir
    )


def stream_receipt_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each corrected receipt."""
    return _replay_source_table(
        ReceiptUpsertStream(spark, create_scratch_folder(spark)), data_dir
    )


def _replay_source_table(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, job.source))
