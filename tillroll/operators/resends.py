"""Operators for resends: corrected receipts that stores send in full, possibly more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from tillroll.functions import filled
from tillroll.layout import FIELDS
from tillroll.operators.filters import drop_incomplete
from tillroll.operators.records import parse_records


def is_usable_resend() -> Column:
    """Return a predicate for resends with a non-empty `receipt_id` and non-null `raw_lines`."""
    return coalesce(filled("receipt_id"), lit(False)) & col("raw_lines").isNotNull()


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the latest usable resend for each receipt, breaking ties by highest `resend_id`."""
    return (
        resends.filter(is_usable_resend())
        .groupBy("receipt_id")
        .agg(F.max(struct("sent_at", "resend_id", "raw_lines")).alias("latest"))
        .select("receipt_id", "latest.*")
    )


def explode_resent_lines(resends: DataFrame) -> DataFrame:
    """Explode resends into one row per line, with `resent_receipt`, `resend_id` and `raw_line`."""
    return resends.select(
        col("receipt_id").alias("resent_receipt"),
        "resend_id",
        explode("raw_lines").alias("raw_line"),
    )


def parse_resent_records(resends: DataFrame) -> DataFrame:
    """Parse complete lines into records, taking `receipt_id` and `resend_id` from the resend."""
    records = drop_incomplete(parse_records(explode_resent_lines(resends)))
    return records.withColumn("receipt_id", col("resent_receipt")).select(
        *FIELDS, "resend_id"
    )
