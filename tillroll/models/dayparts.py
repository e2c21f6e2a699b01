"""Cluster items by their hourly sales distribution."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from tillroll.functions import filled, hour_of_day
from tillroll.models import UNTIL_CONVERGED
from tillroll.operators.records import parse_and_drop_invalid
from tillroll.scratch import materialize
from tillroll.sinks.tables import write_table

HOURS = range(24)

_ITEMS_PER_PARTITION = 100_000


def build_hour_profiles(records: DataFrame, min_rows: int) -> DataFrame:
    """Compute the fraction of rows per hour (`profile`) for items with at least `min_rows` rows."""
    shares = [count_if(col("hour") == hour) / count("*") for hour in HOURS]
    return (
        parse_and_drop_invalid(records.filter(filled("item_name")), hour=hour_of_day())
        .groupBy("item_name")
        .agg(count("*").alias("row_count"), array(*shares).alias("profile"))
        .filter(col("row_count") >= min_rows)
    )


def item_hour_clusters(
    records: DataFrame,
    means_path: str,
    num_clusters: int = 6,
    min_rows: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster items with k-means and write each cluster's mean profile to `means_path`.

    Clusters are numbered from 1, ordered by their minimum item name.
    """
    profiles = materialize(build_hour_profiles(records, min_rows))
    assignments = _assign_clusters(profiles, num_clusters, seed)
    centroids = write_table(
        assignments.groupBy("prediction").agg(
            F.min("item_name").alias("first_item"),
            count("*").alias("items"),
            array(*[avg(get("profile", hour)) for hour in HOURS]).alias("mean_profile"),
        )
        # An unpartitioned window is safe here: there is only one row per cluster.
        .withColumn("cluster_no", row_number().over(Window.orderBy("first_item"))),
        means_path,
    )
    squared_diffs = zip_with("profile", "mean_profile", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "prediction").select(
        "item_name", "row_count", "cluster_no", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_items, has_variance = profiles.agg(
        count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not has_variance or num_clusters < 2:
        return profiles.withColumn("prediction", lit(0))
    # Initial centroids are sampled per partition, so partitioning must depend only on the items.
    num_partitions = math.ceil(num_items / _ITEMS_PER_PARTITION)
    points = profiles.withColumn("features", array_to_vector("profile"))
    training = points.repartition(num_partitions, "item_name").sortWithinPartitions(
        "item_name"
    )
    return (
        KMeans(k=num_clusters, seed=seed, maxIter=UNTIL_CONVERGED)
        .fit(training)
        .transform(points)
    )
