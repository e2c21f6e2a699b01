"""Deterministic receipt-level sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, pmod, xxhash64

from tillroll.functions import filled
from tillroll.layout import DESSERT_CATEGORIES
from tillroll.operators.filters import filter_category
from tillroll.operators.records import MEASURES, parse_and_drop_invalid
from tillroll.sinks.tables import write_table

_HASH_BUCKETS = 2**40


def sample_receipts(records: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample receipts with probability `rate`, keeping all rows of each sampled receipt.

    Sampling uses a hash of the seed and `receipt_id`, so it needs no shuffle and does not
    depend on row order, partitioning or retries.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"rate must be above 0 and at most 1, not {rate}")
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), "receipt_id"), lit(_HASH_BUCKETS))
    return records.filter(filled("receipt_id") & (bucket < round(rate * _HASH_BUCKETS)))


def sampled_category_sales(
    records: DataFrame,
    sample_path: str,
    rate: float = 0.1,
    seed: int = 0,
    categories: Sequence[str] = DESSERT_CATEGORIES,
) -> DataFrame:
    """Write a sample of all categories to `sample_path` and extrapolate sales for `categories`.

    Categories that have sales but are absent from the sample are filled with zeros.
    """

    def filter_valid_sales(df: DataFrame) -> DataFrame:
        return parse_and_drop_invalid(
            filter_category(df, categories).filter(filled("receipt_id")), *MEASURES
        )

    sample_df = write_table(sample_receipts(records, rate, seed), sample_path)
    estimates = (
        filter_valid_sales(sample_df)
        .groupBy("category")
        .agg(
            count_distinct("receipt_id").alias("sampled_receipts"),
            F.round(F.sum("item_count") / rate).cast("bigint").alias("est_count"),
            F.round(F.sum("line_price") / rate).cast("bigint").alias("est_price"),
        )
    )
    categories_with_sales = filter_valid_sales(records).select("category").distinct()
    return categories_with_sales.join(estimates, "category", "left").fillna(0)
