"""Approximate quantiles and heavy hitters using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from tillroll.functions import filled
from tillroll.operators.records import parse_and_drop_invalid

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_basket_value_quantiles(
    records: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate basket value quantiles by location and age band (rank error <= 1 / `accuracy`)."""
    group_keys = ("store_location", "buyer_age")
    quantiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        parse_and_drop_invalid(records.filter(filled("receipt_id")), "line_price")
        .groupBy(*group_keys, "receipt_id")
        .agg(F.sum("line_price").alias("value"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("basket_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_items(
    records: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find item names in at least `min_share` of a location's rows, regardless of cardinality.

    Items up to `error` below that share may also be returned. The count error is less than half of
    `error` times the location's row count, since the sketch error is at most 3.5 / its capacity.
    """
    threshold = min_share - error / 2
    top_items = call_function(
        "approx_top_k",
        col("item_name"),
        lit(math.ceil(1 / (min_share - error))),
        lit(math.ceil(8 / error)),
    )
    return (
        records.filter(filled("store_location", "item_name"))
        .groupBy("store_location")
        .agg(count("*").alias("location_rows"), top_items.alias("leaders"))
        .select("*", inline("leaders").alias("item_name", "approx_rows"))
        .filter(col("approx_rows") >= threshold * col("location_rows"))
        .select("store_location", "item_name", "location_rows", "approx_rows")
    )
