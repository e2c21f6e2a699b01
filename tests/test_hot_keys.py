"""Data skew tests: a file, group or receipt with most of the rows must be split across tasks."""

from itertools import permutations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.builders import make_baskets_df
from tests.compare import assert_same_rows
from tillroll.baskets.pairs import build_baskets
from tillroll.models.recommendations import ANY_BASKET, Recommender
from tillroll.operators.graph import solve_fixed_point, salt_sources
from tillroll.operators.ordering import number_records, with_running_totals
from tillroll.session import session_settings


@pytest.fixture
def as_on_large_data(spark):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_task_share(df: DataFrame, column: str) -> float:
    """Return the largest fraction of a column's non-null values computed by a single task."""
    counts = [
        n for _, n in df.groupBy(spark_partition_id()).agg(count(column)).collect()
    ]
    return max(counts) / sum(counts)


def test_large_file_is_numbered_across_tasks(spark, as_on_large_data):
    archive_df = spark.range(20_000, numPartitions=2).selectExpr(
        "if(id > 9, 'hot.csv', 'cold.csv') AS file_name", "100 * id AS byte_offset"
    )
    assert (
        max_task_share(number_records(archive_df, range_bytes=10_000), "line_no") < 0.25
    )


def test_skewed_group_is_ranked_across_tasks(spark, as_on_large_data):
    df = spark.range(20_000, numPartitions=2).withColumn("shelf", col("id") > 9)
    ranked_df = with_running_totals(df, ["shelf"], ["id"], range_rows=100, place=lit(1))
    assert max_task_share(ranked_df, "place") < 0.25


def test_large_receipt_is_aggregated_in_small_blocks(spark):
    large_basket = [f"item {i}" for i in range(5_000)] * 3
    blocks_df = build_baskets(
        make_baskets_df(spark, [large_basket]), set_aside=0, block_size=100
    ).blocks
    sizes = [len(row["items"]) for row in blocks_df.collect()]
    assert sum(sizes) == 5_000 and max(sizes) < 200


@pytest.mark.parametrize("width", [256, 257])
def test_three_identical_baskets_produce_all_pair_rules_regardless_of_size(
    spark, width
):
    basket = [f"item {i}" for i in range(width)]
    rules_df = Recommender.fit(make_baskets_df(spark, [basket] * 3)).rules
    pairs_df = rules_df.filter(rules_df.cue != ANY_BASKET).select("cue", "item_name")
    assert sorted(pairs_df.collect()) == sorted(permutations(basket, 2))


def test_recommendation_candidates_for_large_receipt_are_computed_across_tasks(spark):
    names = [f"item {i}" for i in range(5_000)]
    recommender = Recommender.fit(
        make_baskets_df(spark, [["milk", name] for name in names] * 3)
    )
    basket_df = make_baskets_df(spark, [names[1:]]).select("receipt_id", "item_name")
    assert max_task_share(recommender.offers(basket_df), "chance") < 0.3
    assert recommender.suggest(basket_df).collect() == [("r0", ["milk", "item 0"])]


def test_salting_distributes_hub_node_without_changing_solution(
    spark, as_on_large_data
):
    num_leaves = 2_000
    leaves_df = spark.range(1, num_leaves + 1)
    coefficients_df = leaves_df.selectExpr(
        "id AS target", "0L AS source", "0.1D AS coefficient"
    ).union(leaves_df.select(lit(0), "id", lit(0.1 / num_leaves)))
    salted_df = salt_sources(coefficients_df, entries_per_salt=20).repartition(
        "source", "salt"
    )
    assert max_task_share(salted_df, "coefficient") < 0.25
    constants_df = spark.range(num_leaves + 1).selectExpr(
        "id AS node", "double(id = 0) AS constant"
    )
    solution_df = solve_fixed_point(
        coefficients_df, constants_df, 0.1, 1e-10, entries_per_salt=20
    )
    expected = [
        (0, 1 / 0.99),
        *((leaf, 0.1 / 0.99) for leaf in range(1, num_leaves + 1)),
    ]
    assert_same_rows(solution_df.collect(), expected)
