"""Market basket analysis queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import itemsets, network, pairs, receipts
from tillroll.scratch import create_scratch_folder
from tillroll.sinks.tables import write_table
from tillroll.sources.tables import receipt_rows


def receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into one row per receipt and write the result as a table."""
    baskets = receipts.receipt_baskets(receipt_rows(spark, data_dir))
    return write_table(baskets, f"{create_scratch_folder(spark)}/baskets")


def dessert_companion_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other categories co-purchased with each dessert item, with their lift."""
    return receipts.companion_categories(receipt_rows(spark, data_dir))


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support and lift for co-purchased item pairs."""
    return pairs.item_pair_lift(receipt_rows(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets with a support of at least 0.001."""
    return itemsets.frequent_itemsets(receipt_rows(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that associate buyer attributes and other purchases with dessert categories."""
    return itemsets.association_rules(receipt_rows(spark, data_dir))


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph."""
    return network.item_copurchase_rank(receipt_rows(spark, data_dir))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased items across categories."""
    return network.item_communities(receipt_rows(spark, data_dir))
