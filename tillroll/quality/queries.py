"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import deliveries, fields, names, numbering, reports
from tillroll.sources.tables import read_table, receipt_rows, receipt_text


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, overlong, empty-name, unparsable and duplicate lines per source file."""
    return deliveries.file_quality_summary(receipt_text(spark, data_dir))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another name, either in full or truncated."""
    return deliveries.overlapping_files(receipt_text(spark, data_dir))


def missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt number gaps and count the numbers in each seen only on incomplete lines."""
    return numbering.missing_receipts(receipt_text(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality, maximum length and mode of every field."""
    return fields.field_profile(receipt_rows(spark, data_dir))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw unit count and line amount with its parsed numeric value."""
    return fields.audit_measure_parsing(receipt_rows(spark, data_dir))


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each barcode's check digit, names, categories and consistency with the catalog."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return fields.barcode_audit(receipt_rows(spark, data_dir), catalog_df)


def strict_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which report slices would fail in strict mode and count their invalid lines."""
    return reports.strict_report_check(receipt_text(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue excluded from the sex and age reports due to missing buyer flags."""
    return reports.report_reconciliation(receipt_text(spark, data_dir))


def normalize_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item name spelling with its normalized form."""
    return names.name_spellings(receipt_rows(spark, data_dir))


def similar_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate item names that normalization does not merge."""
    return names.similar_item_names(receipt_rows(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes into products across renames and relaunches."""
    return names.product_identity_groups(receipt_rows(spark, data_dir))


def late_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving sales in each monthly file that require reprocessing earlier months."""
    return deliveries.late_delivered_sales(receipt_text(spark, data_dir))


def item_sales_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item report with lines deduplicated across files."""
    return reports.item_sales_without_redeliveries(receipt_text(spark, data_dir))


def receipt_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with inconsistent location, time or buyer values, or an incorrect weekday."""
    return fields.receipt_conflicts(receipt_rows(spark, data_dir))
