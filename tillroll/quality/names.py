"""Entity resolution for products whose sales are split across item names and barcodes."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from tillroll.functions import (
    character_grams,
    filled,
    fold_name,
    sum_or_zero,
    tidy_spaces,
    to_int,
)
from tillroll.operators.graph import connected_components
from tillroll.operators.records import normalize_item_names
from tillroll.operators.similarity import find_similar_sets
from tillroll.scratch import materialize


def name_spellings(records: DataFrame) -> DataFrame:
    """Return each item name spelling with its normalized form, row count and variant count."""
    spellings_df = materialize(
        records.filter(col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            tidy_spaces("item_name").alias("clean_name"), count("*").alias("row_count")
        )
    )
    variants_df = spellings_df.groupBy("clean_name").agg(count("*").alias("spellings"))
    return spellings_df.join(variants_df, "clean_name").select(
        *spellings_df.columns, "spellings"
    )


def similar_item_names(
    records: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of normalized names in a category with similar character bigrams.

    Character width, ASCII case and spaces are ignored. Names with identical bigrams are
    deduplicated into one set before the similarity join.
    """
    spellings_df = records.filter(filled("category", "item_name")).select(
        "category", "item_name"
    )
    names_df = materialize(
        normalize_item_names(spellings_df.distinct())
        .distinct()
        .withColumn("folded", fold_name("item_name"))
        .withColumn("tokens", sort_array(array_distinct(character_grams("folded", 2))))
        .drop("folded")
    ).filter(array_size("tokens") > 0)
    token_sets_df = materialize(
        names_df.select("category", "tokens")
        .distinct()
        .withColumn("set_id", monotonically_increasing_id())
    )
    members_df = names_df.join(token_sets_df, ["category", "tokens"]).select(
        "set_id", "category", "item_name"
    )
    similar_pairs_df = find_similar_sets(token_sets_df, "category", threshold).union(
        token_sets_df.select("set_id", "set_id", lit(1.0))
    )
    return (
        similar_pairs_df.join(members_df.toDF("left_id", "category", "left"), "left_id")
        .join(
            members_df.toDF("right_id", "category", "right"), ["right_id", "category"]
        )
        .filter((col("left_id") != col("right_id")) | (col("left") < col("right")))
        .select(
            "category",
            least("left", "right").alias("name_a"),
            greatest("left", "right").alias("name_b"),
            "similarity",
        )
    )


def product_identity_groups(records: DataFrame) -> DataFrame:
    """Group barcodes into connected components by shared item names and total each group.

    Each barcode is linked only to the minimum barcode for its name, so a widely shared name adds
    one edge per barcode rather than one per pair.
    """
    sales_df = materialize(
        records.filter(filled("jan_code"))
        .groupBy("jan_code", "item_name")
        .agg(sum_or_zero(to_int("line_price")).alias("price"))
        .transform(normalize_item_names)
    )
    named_df = sales_df.filter(~col("item_name").isin("", " "))
    min_barcodes_df = named_df.groupBy("item_name").agg(
        F.min("jan_code").alias("first_code")
    )
    edges_df = named_df.join(min_barcodes_df, "item_name").select(
        "jan_code", "first_code"
    )
    barcodes_df = materialize(
        sales_df.groupBy("jan_code")
        .agg(F.sum("price").alias("price"))
        .join(
            connected_components(edges_df).toDF("jan_code", "component"),
            "jan_code",
            "left",
        )
        .select(
            "jan_code", coalesce("component", "jan_code").alias("group_code"), "price"
        )
    )
    groups_df = barcodes_df.groupBy("group_code").agg(
        count("*").alias("group_size"), F.sum("price").alias("group_price")
    )
    return barcodes_df.join(groups_df, "group_code").select(
        "jan_code", *groups_df.columns
    )
