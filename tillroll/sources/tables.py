"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.layout import FIELDS

RECORD_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

TABLE_SCHEMAS = {
    "receipt_text": "file_name string, byte_offset bigint, raw_line string",
    "receipt_rows": RECORD_SCHEMA,
    "receipt_feed": "message_id bigint, sent_at timestamp_ntz, raw_line string",
    "receipt_resends": (
        "resend_id bigint, sent_at timestamp_ntz, receipt_id string, raw_lines array<string>"
    ),
    "product_catalog": (
        "jan_code string, item_name string, maker string, category_code string, "
        "category string, list_price int"
    ),
    "report_requests": "request_id bigint, report_name string, category string, buyer_flag string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def receipt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw receipt records, stored as 20 string columns."""
    return read_table(spark, data_dir, "receipt_rows")


def receipt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered files: one row per line, with its file name and byte offset."""
    return read_table(spark, data_dir, "receipt_text")
