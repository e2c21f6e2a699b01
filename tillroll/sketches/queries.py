"""Entry points for running approximate queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.scratch import create_scratch_folder
from tillroll.sinks.tables import write_table
from tillroll.sketches import distinct, distributions, sampling
from tillroll.sources.tables import receipt_rows


def approx_receipts_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipts per item, by month of the year and overall."""
    return distinct.approx_receipts_per_item(receipt_rows(spark, data_dir))


def approx_rolling_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products sold per category over trailing 7- and 28-day windows."""
    sketches = distinct.daily_assortment(receipt_rows(spark, data_dir))
    return distinct.rolling_assortment(
        write_table(sketches, f"{create_scratch_folder(spark)}/daily")
    )


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of spend per receipt, by location and age band."""
    return distributions.approx_basket_value_quantiles(receipt_rows(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items appear in at least 0.5% of the rows for each location type."""
    return distributions.approx_frequent_items(receipt_rows(spark, data_dir))


def sampled_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dessert sales from a materialized 10% sample of receipts."""
    sample_path = f"{create_scratch_folder(spark)}/sample"
    return sampling.sampled_category_sales(receipt_rows(spark, data_dir), sample_path)
