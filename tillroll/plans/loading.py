"""Load receipt files into columnar tables, so that downstream jobs do not have to parse text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, lpad, when

from tillroll import files
from tillroll.files import Paths
from tillroll.functions import sale_time, to_int
from tillroll.layout import FIELD_COUNT, FIELDS
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.records import (
    MEASURES,
    evaluate_once,
    normalize_item_names,
    parse_records,
    select_measures,
)
from tillroll.sinks.tables import write_table
from tillroll.sources.deliveries import FileLedger
from tillroll.sources.lines import read_numbered_lines, fixed_file_splits
from tillroll.sources.literals import empty_table

TYPED_SCHEMA = (
    "file_name string, line_no bigint, store_location string, receipt_id string, "
    "sold_at timestamp_ntz, weekday string, is_holiday string, buyer_sex string, "
    "buyer_age string, item_name string, jan_code string, unit_price int, item_count int, "
    "line_price int, maker string, category_code string, category string"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string, reason string"


def load_records(spark: SparkSession, input_path: Paths, output: str) -> DataFrame:
    """Overwrite `output` with one row of 20 raw string columns per line, and return the table."""
    files.require_inputs_outside_output(spark, input_path, output)
    with fixed_file_splits(spark):
        records = parse_records(read_numbered_lines(spark, input_path))
        return write_table(
            records.select("file_name", "line_no", "field_count", *FIELDS), output
        )


def run_extract(
    records: DataFrame, output: str, selection: Selection = DESSERTS
) -> DataFrame:
    """Write the selected records, partitioned by category, with only the columns reports use."""
    slice_columns = ("category", "buyer_sex", "buyer_age")
    period_columns = ("sale_month", "sale_hour")
    selected = records.filter(selection.matches("buyer_sex", "buyer_age"))
    extract = select_measures(selected, *slice_columns, *period_columns)
    stored = write_table(extract, output, "category")
    return stored.select(*slice_columns, "item_name", *period_columns, *MEASURES)


def validate_records(numbered_lines: DataFrame) -> DataFrame:
    """Parse lines into typed records. `reason` is the first failed check, or null if valid."""
    int_columns = {name: to_int(name) for name in ("unit_price", *MEASURES)}
    records = evaluate_once(
        parse_records(numbered_lines), sold_at=sale_time(), **int_columns
    )
    return normalize_item_names(records).withColumn(
        "reason",
        when(col("field_count") < FIELD_COUNT, "incomplete")
        .when(isnull("sold_at"), "bad_time")
        .when(isnull("item_count") | isnull("line_price"), "bad_number"),
    )


class TypedReceipts:
    """Validated records partitioned by month of sale, with a quarantine for invalid lines.

    Each file is loaded once, tracked by name. Rows are also partitioned by delivery number, so a
    retry overwrites its own partial output and readers can exclude an uncommitted load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._ledger = FileLedger(spark, f"{path}/ledger")

    def load(self, input_path: Paths) -> None:
        """Load any unprocessed files from a file path, directory or glob pattern."""
        for delivery in self._ledger.deliveries(input_path):
            with fixed_file_splits(self._spark):
                records = validate_records(
                    read_numbered_lines(self._spark, delivery.paths)
                )
                self._write(records, delivery.number)

    def read(self) -> DataFrame:
        """Return the loaded records. Filtering on `sold_in` (e.g. `2024-05`) prunes partitions."""
        return self._read("loaded", f"{TYPED_SCHEMA}, sold_in string")

    def read_quarantine(self) -> DataFrame:
        """Return the invalid lines with their file name, line number, raw text and reason."""
        return self._read("quarantined", QUARANTINE_SCHEMA)

    def _write(self, records: DataFrame, delivery_number: int) -> None:
        """Write all records in one pass, partitioned by outcome, so each line is parsed once."""
        is_invalid = col("reason").isNotNull()
        year_month = concat_ws("-", "sale_year", lpad("sale_month", 2, "0"))
        (
            records.select(
                *empty_table(self._spark, TYPED_SCHEMA).columns,
                when(is_invalid, col("raw_line")).alias("raw_line"),
                "reason",
                when(is_invalid, "quarantined").otherwise("loaded").alias("outcome"),
                when(is_invalid, "undated").otherwise(year_month).alias("sold_in"),
                lit(delivery_number).alias("delivery"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("outcome", "sold_in", "delivery")
            .parquet(f"{self._path}/lines")
        )

    def _read(self, outcome: str, schema: str) -> DataFrame:
        empty = empty_table(self._spark, schema)
        partition_path = f"{self._path}/lines/outcome={outcome}"
        if not files.exists(self._spark, partition_path):
            return empty
        stored = self._spark.read.schema(schema).parquet(
            files.literal_pattern(partition_path)
        )
        return stored.filter(col("delivery") <= self._ledger.last_done()).select(
            empty.columns
        )
