"""Batch jobs over a data directory. Each writes to scratch space and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.layout import DESSERT_CATEGORIES
from tillroll.operators import cleaning
from tillroll.operators.reports import AGE, AGE_AND_SEX, HOUR, ITEM, MONTH, SEX, Report
from tillroll.operators.suite import with_named_dimensions
from tillroll.plans.cleaning import run_cleaned_report, run_cleaning, run_repair
from tillroll.plans.loading import TypedReceipts, load_records, run_extract
from tillroll.plans.reports import read_report, run_report, store_categories
from tillroll.plans.requests import run_requests
from tillroll.plans.resends import RecordTable
from tillroll.plans.suite import export_suite, read_suite, run_suite
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.scratch import create_scratch_folder
from tillroll.sinks.records import read_records
from tillroll.sinks.tables import write_table
from tillroll.sources.archive import unpack_lines, unpacked
from tillroll.sources.literals import literal_table
from tillroll.sources.tables import read_table, receipt_rows, receipt_text


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per item in each dessert category."""
    return _run_and_read_report(spark, data_dir, ITEM)


def item_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per dessert item and month of the year."""
    return _run_and_read_report(spark, data_dir, MONTH)


def item_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per dessert item and hour of the day."""
    return _run_and_read_report(spark, data_dir, HOUR)


def item_sales_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per dessert item for male and for female buyers."""
    return _run_and_read_report(spark, data_dir, SEX)


def item_sales_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per dessert item for each age band."""
    return _run_and_read_report(spark, data_dir, AGE)


def item_sales_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per dessert item for each age band and sex."""
    return _run_and_read_report(spark, data_dir, AGE_AND_SEX)


def quoted_csv_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item report with the files parsed as quoted CSV, which recovers names with commas."""
    return _run_and_read_report(spark, data_dir, ITEM, quoted=True)


def sales_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item, month, hour, sex and age reports in a single pass over the files."""
    output = _new_output(spark)
    with unpacked(receipt_text(spark, data_dir), unpack_lines) as input_path:
        run_suite(spark, input_path, output)
    return with_named_dimensions(read_suite(spark, output))


def sorted_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five reports from the record table as numbered lines of text."""
    return export_suite(receipt_rows(spark, data_dir), _new_output(spark))


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all report requests."""
    requests = read_table(spark, data_dir, "report_requests")
    return run_requests(receipt_text(spark, data_dir), requests, _new_output(spark))


def replace_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item report on the archive, then rebuild requested categories from the live feed."""
    output = _new_output(spark)
    requests = read_table(spark, data_dir, "report_requests")
    requested = requests.filter(col("report_name") == ITEM.name).select("category")
    desserts = literal_table(
        spark, ["category"], [[name] for name in DESSERT_CATEGORIES]
    )
    store_categories(receipt_text(spark, data_dir), output, desserts.union(requested))
    store_categories(
        read_table(spark, data_dir, "receipt_feed").distinct(), output, requested
    )
    return read_report(spark, output)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records of every file, numbered and with normalized item names."""
    output = _new_output(spark)
    with unpacked(receipt_text(spark, data_dir)) as input_path:
        run_cleaning(spark, input_path, output)
    return read_records(spark, output)


def clean_then_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item report on cleaned records, grouping by whitespace-normalized item name."""
    cleaned_output = _new_output(spark)
    report_output = _new_output(spark)
    with unpacked(receipt_text(spark, data_dir)) as input_path:
        run_cleaned_report(spark, input_path, cleaned_output, report_output)
    return read_report(spark, report_output)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cleaning drops, with file and line number so senders can trace them."""
    incomplete = cleaning.number_incomplete_lines(receipt_text(spark, data_dir))
    return write_table(cleaning.rejected_records(incomplete), _new_output(spark))


def repair_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lines without a category from the product catalog, and return the repaired rows."""
    incomplete = cleaning.number_incomplete_lines(receipt_text(spark, data_dir))
    catalog = read_table(spark, data_dir, "product_catalog")
    return run_repair(incomplete, catalog, _new_output(spark)).select(
        "file_name",
        "line_no",
        "jan_code",
        "item_name",
        "item_count",
        "line_price",
        "maker",
        "category_code",
        "category",
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of every file into a row of 20 raw string columns."""
    with unpacked(receipt_text(spark, data_dir)) as input_path:
        return load_records(spark, input_path, _new_output(spark))


def load_typed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines that pass validation, with typed timestamp and numeric columns."""
    receipts = TypedReceipts(spark, _new_output(spark))
    with unpacked(receipt_text(spark, data_dir)) as input_path:
        receipts.load(input_path)
    return receipts.read().drop("sold_in")


def load_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then the feed, into a star schema and return product keys and totals."""
    warehouse = SalesWarehouse(spark, _new_output(spark))
    warehouse.load(receipt_text(spark, data_dir), 1)
    warehouse.load(read_table(spark, data_dir, "receipt_feed").distinct(), 2)
    return warehouse.product_totals()


def dessert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dessert records of known buyer groups, with only the columns that reports use."""
    return run_extract(receipt_rows(spark, data_dir), _new_output(spark))


def merge_resent_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge resends into the record table and return the latest version of every receipt."""
    table = RecordTable(spark, _new_output(spark))
    table.create(receipt_rows(spark, data_dir))
    table.merge(
        read_table(spark, data_dir, "receipt_resends"), aside=_new_output(spark)
    )
    return table.read()


def _new_output(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark)}/output"


def _run_and_read_report(
    spark: SparkSession, data_dir: str, report: Report, quoted: bool = False
) -> DataFrame:
    output = _new_output(spark)
    with unpacked(receipt_text(spark, data_dir), unpack_lines) as input_path:
        run_report(spark, input_path, output, report, quoted=quoted)
    return read_report(spark, output, report)
