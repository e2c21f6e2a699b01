"""Entry points that run the models on a data directory, holding out the last quarter of 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    buyers,
    categories,
    dayparts,
    demand,
    missions,
    recommendations,
)
from tillroll.scratch import create_scratch_folder
from tillroll.sources.tables import receipt_rows

CUTOFF = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 4)


def buyer_sex_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the buyer's sex for held-out, undated and unlabelled receipts."""
    return buyers.buyer_sex_model(receipt_rows(spark, data_dir), CUTOFF)


def buyer_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the buyer's age band for held-out, undated and unlabelled receipts."""
    return buyers.buyer_age_model(receipt_rows(spark, data_dir), CUTOFF)


def item_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of new and uncategorised item names."""
    return categories.item_category_model(receipt_rows(spark, data_dir), CUTOFF)


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily units per category."""
    return demand.daily_demand_forecast(receipt_rows(spark, data_dir), FORECAST_START)


def item_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by their hourly sales profile."""
    centroids_path = f"{create_scratch_folder(spark)}/means"
    return dayparts.item_hour_clusters(receipt_rows(spark, data_dir), centroids_path)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items per test basket and flag whether they include its held-out item."""
    return recommendations.basket_recommendations(receipt_rows(spark, data_dir), CUTOFF)


def shopping_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each receipt's mixture of the shopping missions learned from the data."""
    missions_path = f"{create_scratch_folder(spark)}/missions"
    return missions.shopping_missions(receipt_rows(spark, data_dir), missions_path)
