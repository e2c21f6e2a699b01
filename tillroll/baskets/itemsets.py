"""Frequent itemset and association rule mining, with no limit on itemset size.

MLlib's FP-growth is not used because its recursion depth grows with basket size, so one very
large receipt overflows an executor's stack.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    substr,
    when,
)

from tillroll.functions import filled
from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, SEX_FLAGS
from tillroll.operators.joins import broadcast_if_small
from tillroll.scratch import materialize

MIN_RECEIPTS = 3

_CATEGORY_TAG = "category="


def mine_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets with `receipt_count` >= `min_count` as sorted `members` arrays.

    `basket_items` has `receipt_id` and `member` columns. Only frequent members are collected per
    receipt, which bounds each array at `rows / min_count` elements. Itemsets then grow by one
    member per iteration: each frequent `prefix` keeps the suffixes (`rest`) of the baskets that
    contain it. Identical suffixes are merged into one weighted row, and members that do not form
    a frequent extension of the prefix are pruned.
    """
    vocabulary = materialize(
        basket_items.groupBy("member")
        .count()
        .filter(col("count") >= min_count)
        # Sort by ascending frequency so the most frequent prefixes have the shortest suffixes.
        .orderBy("count", "member")
        .select(monotonically_increasing_id().alias("item"), "member")
    )
    projected = materialize(
        basket_items.join(broadcast_if_small(vocabulary), "member")
        .groupBy("receipt_id")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .groupBy(array().cast("array<bigint>").alias("prefix"), "rest")
        .agg(count("*").alias("receipts"))
    )
    levels = [_frequent_extensions(projected, min_count)]
    while not levels[-1].isEmpty():
        pruned = (
            projected
            if len(levels) == 1
            else _prune_infrequent_members(projected, levels[-1])
        )
        projected = _extend_prefixes(pruned)
        levels.append(_frequent_extensions(projected, min_count))
    return (
        reduce(DataFrame.union, levels)
        .select(array_append("prefix", col("item")).alias("items"), "receipt_count")
        .withColumn("item", explode("items"))
        .join(vocabulary, "item")
        .groupBy("items", "receipt_count")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("members", "receipt_count")
    )


def frequent_itemsets(
    records: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find sets of item names that meet `min_support` and occur in at least three baskets."""
    basket_items = records.filter(filled("receipt_id", "item_name")).select(
        "receipt_id", col("item_name").alias("member")
    )
    num_receipts = basket_items.select("receipt_id").distinct().count()
    return mine_frequent_itemsets(
        basket_items, _min_count(num_receipts, min_support)
    ).select(
        col("members").alias("item_names"),
        array_size("members").alias("set_size"),
        "receipt_count",
        (col("receipt_count") / num_receipts).alias("support"),
    )


def association_rules(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    min_support: Fraction = Fraction(1, 500),
    min_confidence: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Mine association rules whose consequent is a purchase from one of `categories`.

    Antecedents are sets of receipt tags (`category=`, `sex=`, `age=`).
    """
    valid_records = records.filter(filled("receipt_id"))
    tags = array(
        when(filled("category"), concat(lit(_CATEGORY_TAG), "category")),
        when(col("buyer_sex").isin(*SEX_FLAGS), concat(lit("sex="), "buyer_sex")),
        when(col("buyer_age").isin(*AGE_FLAGS), concat(lit("age="), "buyer_age")),
    )
    receipt_tags = valid_records.select(
        "receipt_id", explode(tags).alias("member")
    ).dropna()
    num_receipts = valid_records.select("receipt_id").distinct().count()
    itemsets = materialize(
        mine_frequent_itemsets(receipt_tags, _min_count(num_receipts, min_support))
    )

    base_rates = itemsets.filter(array_size("members") == 1).select(
        get("members", 0).alias("tag"),
        (col("receipt_count") / num_receipts).alias("base_rate"),
    )
    confidence = col("receipt_count") / col("antecedent_receipts")
    return (
        itemsets.withColumn("tag", explode("members"))
        .filter(col("tag").isin([_CATEGORY_TAG + category for category in categories]))
        .withColumn("antecedent", array_remove("members", col("tag")))
        .join(itemsets.toDF("antecedent", "antecedent_receipts"), "antecedent")
        .filter(
            col("receipt_count") * min_confidence.denominator
            >= col("antecedent_receipts") * min_confidence.numerator
        )
        .join(base_rates, "tag")
        .select(
            "antecedent",
            substr("tag", lit(len(_CATEGORY_TAG) + 1)).alias("dessert"),
            col("receipt_count").alias("joint_receipts"),
            confidence.alias("confidence"),
            (confidence / col("base_rate")).alias("lift"),
        )
    )


def _min_count(num_receipts: int, min_support: Fraction) -> int:
    return max(MIN_RECEIPTS, math.ceil(num_receipts * min_support))


def _frequent_extensions(projected: DataFrame, min_count: int) -> DataFrame:
    return materialize(
        projected.withColumn("item", explode("rest"))
        .groupBy("prefix", "item")
        .agg(F.sum("receipts").alias("receipt_count"))
        .filter(col("receipt_count") >= min_count)
    )


def _prune_infrequent_members(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    extensions_by_prefix = (
        extensions.groupBy("prefix")
        .agg(sort_array(collect_list("item")).alias("viable"))
        .filter(array_size("viable") > 1)
    )
    return (
        projected.filter(array_size("rest") > 1)
        .join(extensions_by_prefix, "prefix")
        .withColumn("rest", array_intersect("viable", "rest"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    return materialize(
        projected.select("*", posexplode("rest").alias("position", "item"))
        .filter(col("position") + 1 < array_size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("position") + 2, array_size("rest")).alias("rest"),
        )
        .agg(F.sum("receipts").alias("receipts"))
    )
