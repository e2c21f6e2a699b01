"""Test basket analyses against brute-force references, with a focus on very large receipts."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests import brute_force
from tests.builders import make_baskets_df
from tests.compare import assert_same_rows
from tillroll import scratch
from tillroll.baskets import queries
from tillroll.baskets.itemsets import frequent_itemsets
from tillroll.baskets.network import item_communities, item_copurchase_rank
from tillroll.baskets.pairs import build_baskets, item_pair_lift
from tillroll.operators import joins
from tillroll.operators.graph import modularity_communities
from tillroll.session import session_settings
from tillroll.sources.literals import literal_table
from tillroll.sources.tables import receipt_rows


def random_baskets(wide: int) -> list[list[str]]:
    """Generate small baskets with duplicates, `wide` large ones, and an isolated pair and item."""
    rng = random.Random(wide)
    names = [f"{prefix}{i}" for prefix in ("a", "ｱ", "🍮") for i in range(20)]
    small = [rng.choices(names[:45], k=rng.randint(1, 5)) for _ in range(150)]
    large = [rng.sample(names, rng.randint(20, 55)) for _ in range(wide)]
    return [*small, *large, ["x", "y"], ["lone"] * 30]


@pytest.mark.parametrize("wide", [0, 2, 5])
def test_pair_counts_are_exact_regardless_of_wide_basket_count(spark, wide):
    baskets = random_baskets(wide)
    item_counts = Counter(name for basket in baskets for name in set(basket))
    total = len(baskets)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a],
            item_counts[b],
            pair_count / total,
            pair_count * total / item_counts[a] / item_counts[b],
        )
        for (a, b), pair_count in brute_force.count_pairs(baskets).items()
        if pair_count >= 3
    ]
    result_df = item_pair_lift(make_baskets_df(spark, baskets), block_size=8)
    assert_same_rows(result_df.collect(), expected)


def test_pair_lift_is_unchanged_without_broadcast_join(spark, monkeypatch):
    records_df = make_baskets_df(spark, random_baskets(wide=5))
    expected = item_pair_lift(records_df, block_size=8).collect()
    monkeypatch.setattr(joins, "fits_broadcast", lambda table: False)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(item_pair_lift(records_df, block_size=8).collect(), expected)


def test_wide_basket_is_not_exploded_into_pairs(spark):
    wide_basket = [f"item {i}" for i in range(20_000)]
    baskets = build_baskets(
        make_baskets_df(spark, [wide_basket, wide_basket[:2], wide_basket[:2]]),
        set_aside=2,
    )
    assert baskets.wide_sizes == [20_000]
    assert baskets.ordinary_pairs().count() == 1


@pytest.mark.parametrize("wide", [0, 11])
def test_copurchase_rank_matches_reference_page_rank(spark, wide):
    baskets = random_baskets(wide)
    result_df = item_copurchase_rank(make_baskets_df(spark, baskets), block_size=8)
    assert_same_rows(result_df.collect(), brute_force.page_rank(baskets))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_copurchase_rank_on_stored_receipts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = brute_force.page_rank(brute_force.read_baskets(input_dir))
    assert_same_rows(queries.item_copurchase_rank(spark, input_dir).collect(), expected)


def test_frequent_itemsets_has_no_size_limit_and_handles_wide_basket(spark):
    items = [f"item {i}" for i in range(1500)]
    baskets = [list("abcdefg")] * 3 + [items] + [[name] for name in items] * 2
    result_df = frequent_itemsets(make_baskets_df(spark, baskets), Fraction(1, 10_000))
    subsets = [
        list(s) for size in range(1, 8) for s in itertools.combinations("abcdefg", size)
    ]
    expected = [(names, 3) for names in [*subsets, *[[name] for name in items]]]
    assert_same_rows(
        result_df.select("item_names", "receipt_count").collect(), expected
    )


def test_communities_are_connected_modular_and_deterministic(spark, data_dir):
    baskets = brute_force.read_baskets(data_dir)
    item_counts = Counter(itertools.chain(*baskets))
    edges = {
        (a, b): pair_count
        for (a, b), pair_count in brute_force.count_pairs(baskets).items()
        if pair_count >= 3
        and pair_count * len(baskets) >= 2 * item_counts[a] * item_counts[b]
    }
    rows = queries.item_communities(spark, data_dir).collect()
    community = {row.item_name: row.community for row in rows}

    assert sorted(row.item_name for row in rows) == sorted(set(itertools.chain(*edges)))
    internal_edges = [(a, b) for a, b in edges if community[a] == community[b]]
    assert (
        brute_force.components([*internal_edges, *zip(community, community)])
        == community
    )
    sizes = Counter(community.values())
    assert all(row.community_size == sizes[row.community] for row in rows)
    assert brute_force.modularity(edges, community) >= 0.4

    records_df = receipt_rows(spark, data_dir)
    assert_same_rows(
        item_communities(records_df.union(records_df).repartition(5)).collect(), rows
    )


def test_long_path_graph_yields_high_modularity_and_one_scratch_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    edges = dict.fromkeys(itertools.pairwise(f"item {i:04}" for i in range(1501)), 3)
    edges_df = literal_table(spark, ["a", "b"], list(edges)).selectExpr(
        "*", "3 AS weight"
    )
    assert (
        brute_force.modularity(edges, dict(modularity_communities(edges_df).collect()))
        > 0.9
    )
    assert len(list(tmp_path.iterdir())) == 1
