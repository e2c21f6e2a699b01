"""Clean numbered lines and repair rejected ones.

Lines are numbered before filtering, so line numbers always trace back to the source file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillroll.functions import clean_line, filled, is_complete, null_if_empty
from tillroll.layout import FIELDS
from tillroll.operators.ordering import number_records
from tillroll.operators.records import normalize_item_names, parse_records

# Fields that a till leaves blank for an unknown barcode.
CATALOG_FIELDS = ("item_name", "maker", "category_code", "category")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep complete lines and add `clean_line`, for jobs that do not need parsed fields."""
    return lines.filter(is_complete("raw_line")).withColumn(
        "clean_line", clean_line("raw_line")
    )


def clean_records(lines: DataFrame) -> DataFrame:
    """Parse complete lines into records with normalised item names and a `clean_line` column."""
    return normalize_item_names(parse_records(clean_lines(lines)))


def rejected_records(numbered_lines: DataFrame) -> DataFrame:
    """Return the lines that `clean_records` drops, with their source location and field count."""
    incomplete = parse_records(numbered_lines.filter(~is_complete("raw_line")))
    return incomplete.select("file_name", "line_no", "field_count", "raw_line")


def number_incomplete_lines(archive: DataFrame) -> DataFrame:
    """Return the incomplete lines of an archive with their `line_no`.

    Complete lines count towards the numbering, but their text is nulled out to avoid shuffling it.
    """
    text = when(~is_complete("raw_line"), col("raw_line"))
    return number_records(archive.withColumn("raw_line", text)).dropna(
        subset=["raw_line"]
    )


def repair_records(numbered_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse incomplete lines and fill missing fields from the catalog, flagging them `repaired`.

    A line is repairable if it has all fields up to and including `line_price` and the catalog has
    a category for its barcode. Existing non-empty values are preserved.
    """
    catalog_entries = catalog.filter(filled("category")).select(
        "jan_code", struct(*CATALOG_FIELDS).alias("entry")
    )
    has_line_price = col("field_count") > FIELDS.index("line_price")
    repaired_cols = {
        name: when(
            col("repaired"), coalesce(null_if_empty(name), col("entry")[name], lit(""))
        ).otherwise(col(name))
        for name in CATALOG_FIELDS
    }
    return (
        parse_records(numbered_lines.filter(~is_complete("raw_line")))
        .join(catalog_entries, "jan_code", "left")
        .withColumn("repaired", col("entry").isNotNull() & has_line_price)
        .withColumns(repaired_cols)
        .select("file_name", "line_no", "field_count", "raw_line", "repaired", *FIELDS)
    )
