"""Entry points that run individual pipeline steps in isolation on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import is_complete
from tillroll.layout import FIELDS
from tillroll.operators import cleaning, filters, ordering, records, reports
from tillroll.plans.reports import read_report, text_layout
from tillroll.scratch import create_scratch_folder
from tillroll.sinks import records as record_sink
from tillroll.sinks import slices
from tillroll.sources.archive import unpack_files
from tillroll.sources.lines import read_numbered_lines
from tillroll.sources.tables import receipt_rows, receipt_text


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the source text files with its file name and line number."""
    text_dir = f"{create_scratch_folder(spark)}/text"
    unpack_files(receipt_text(spark, data_dir), text_dir)
    return read_numbered_lines(spark, text_dir)


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number for each byte offset in the archived files."""
    numbered_df = ordering.number_records(receipt_text(spark, data_dir))
    return numbered_df.select("file_name", "byte_offset", "line_no")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived lines and keep the records that have all 20 fields."""
    complete_df = filters.drop_incomplete(_read_archived_records(spark, data_dir))
    return complete_df.select("file_name", "byte_offset", "field_count", *FIELDS)


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned records by line number, keeping the first in file name order."""
    archive_df = receipt_text(spark, data_dir)
    join_keys = ["file_name", "byte_offset"]
    # Deduplicate on line positions alone, then join back to fetch the text of the retained rows.
    positions_df = archive_df.select(
        *join_keys, is_complete("raw_line").alias("complete")
    )
    complete_df = ordering.number_records(positions_df).filter("complete")
    deduped_df = ordering.keep_first(complete_df, ["line_no"], ["file_name"]).join(
        archive_df, join_keys
    )
    return cleaning.clean_lines(deduped_df).select(
        "line_no", "file_name", "clean_line", "displaced"
    )


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the dessert categories."""
    return filters.filter_category(receipt_rows(spark, data_dir))


def filter_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dessert records with a known buyer sex."""
    return filters.filter_sex(receipt_rows(spark, data_dir))


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dessert records with a known age band."""
    return filters.filter_age(receipt_rows(spark, data_dir))


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select item name, month, hour, units and amount, parsing the last two as numbers."""
    measures_df = records.select_measures(
        receipt_rows(spark, data_dir), "sale_month", "sale_hour"
    )
    return records.parse_measures(measures_df)


def with_sex_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales-by-sex report from the record table and add a label for each flag."""
    return records.with_sex_label(
        reports.item_sales_by_sex(receipt_rows(spark, data_dir))
    )


def with_age_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales-by-age report from the record table and add a label for each flag."""
    return records.with_age_label(
        reports.item_sales_by_age(receipt_rows(spark, data_dir))
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report from the record table and sort it in output file order."""
    report_df = reports.item_sales_by_hour(receipt_rows(spark, data_dir))
    return slices.sort_report(report_df, text_layout(reports.HOUR))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item report unpartitioned, with category as the first field, and read it back."""
    output_path = f"{create_scratch_folder(spark)}/report"
    report_df = reports.item_sales(_read_archived_records(spark, data_dir))
    layout = slices.TextLayout(
        (), reports.ITEM.keys, slices.tab_separated_line(report_df.columns)
    )
    slices.write_report(report_df, output_path, layout)
    return slices.read_slices(spark, output_path, layout.folders)


def write_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report partitioned by category and read it back."""
    output_path = f"{create_scratch_folder(spark)}/report"
    report_df = reports.item_sales_by_month(_read_archived_records(spark, data_dir))
    slices.write_slices(report_df, output_path, text_layout(reports.MONTH))
    return read_report(spark, output_path, reports.MONTH)


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned records and return the exact output lines, including line number and tab."""
    output_path = f"{create_scratch_folder(spark)}/cleaned"
    numbered_df = ordering.number_records(receipt_text(spark, data_dir))
    record_sink.write_records(cleaning.clean_lines(numbered_df), output_path)
    return (
        slices.read_slices(spark, output_path, ["file_name"])
        .fillna("")
        .select("file_name", "line")
    )


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_records(receipt_text(spark, data_dir))
