"""Field-level profiling, validity and consistency checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    length,
    lit,
    struct,
    weekday,
    when,
)

from tillroll.functions import (
    check_digit_ok,
    filled,
    null_if_empty,
    sale_date,
    sale_time,
    sum_or_zero,
    to_int,
)
from tillroll.layout import FIELDS
from tillroll.operators.records import MEASURES


def value_counts(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per field and `raw_value`, including nulls, in a single scan."""
    unpivoted_df = records.unpivot([], list(fields), "field_name", "raw_value")
    return unpivoted_df.groupBy("field_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def audit_measure_parsing(records: DataFrame) -> DataFrame:
    """Return each raw value of the two measures with its parsed number, or null if invalid."""
    return value_counts(records, MEASURES).select(
        "field_name",
        "raw_value",
        to_int("raw_value").alias("parsed_value"),
        "row_count",
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and mode for all 20 fields."""
    value = null_if_empty("raw_value")
    sort_key = struct((-col("row_count")).alias("negated_count"), "raw_value")
    most_frequent = F.min(when(filled("raw_value"), sort_key))
    # Zero-count null placeholders ensure every field has an output row, even for empty input.
    placeholders_df = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FIELDS))), lit(None).cast("string"), lit(0)
    )
    return (
        value_counts(records, FIELDS)
        .union(placeholders_df)
        .groupBy("field_name")
        .agg(
            sum_or_zero("row_count", isnull("raw_value")).alias("null_count"),
            sum_or_zero("row_count", col("raw_value") == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["raw_value"].alias("top_value"),
            coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
        )
    )


def barcode_audit(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check each barcode for issues that would distort reports grouped by item name."""
    usage_df = (
        records.filter(filled("jan_code"))
        .groupBy(
            "jan_code",
            null_if_empty("item_name").alias("item_name"),
            null_if_empty("category").alias("category"),
        )
        .agg(count("*").alias("rows"))
    )
    lookup_df = catalog.select(
        "jan_code",
        null_if_empty("category").alias("listed_category"),
        lit(True).alias("listed"),
    )
    return (
        usage_df.join(lookup_df, "jan_code", "left")
        .groupBy("jan_code")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("item_name").alias("name_count"),
            count_distinct("category").alias("category_count"),
            check_digit_ok("jan_code").alias("check_digit_ok"),
            (count("listed") > 0).alias("in_catalog"),
            sum_or_zero("rows", col("category") != col("listed_category")).alias(
                "miscategorised_rows"
            ),
        )
    )


def receipt_conflicts(records: DataFrame) -> DataFrame:
    """Find receipts with inconsistent fields and list those fields in `conflicts`.

    A location, time or buyer flag conflicts if its non-empty values differ across rows, which
    splits the receipt across report slices. A weekday conflicts if it doesn't match its row's date.
    """
    header_cols = {
        "store_location": null_if_empty("store_location"),
        "sold_at": sale_time(),
        "buyer_sex": null_if_empty("buyer_sex"),
        "buyer_age": null_if_empty("buyer_age"),
    }
    weekday_mismatch = null_if_empty("weekday") != (weekday(sale_date()) + 1).cast(
        "string"
    )
    checks = {name: F.min(name) != F.max(name) for name in header_cols}
    checks["weekday"] = bool_or("wrong_weekday")
    conflicts = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return (
        records.filter(filled("receipt_id"))
        .withColumns({**header_cols, "wrong_weekday": weekday_mismatch})
        .groupBy("receipt_id")
        .agg(count("*").alias("row_count"), conflicts.alias("conflicts"))
        .filter(array_size("conflicts") > 0)
    )
