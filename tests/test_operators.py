"""Compare the distributed operators with brute-force results, using very small partition sizes."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, when

from tests.brute_force import components, jaccard
from tests.compare import assert_same_rows
from tillroll.operators import joins
from tillroll.operators.graph import connected_components, modularity_communities
from tillroll.operators.joins import as_of_join, fits_broadcast, salted_join
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.similarity import find_similar_sets


def test_running_totals_accumulate_across_ranges(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), n, rng.randint(-5, 9))
        for n in range(400)
    ]
    sums, counts, expected = Counter(), Counter(), []
    for group, position, amount in reversed(rows):
        sums[group] += amount
        counts[group] += 1
        expected.append((group, position, amount, sums[group], counts[group]))
    df = spark.createDataFrame(rows, "shelf string, position int, amount int")
    result = with_running_totals(
        df,
        ["shelf"],
        [desc("position")],
        range_rows=7,
        total=col("amount"),
        number=lit(1),
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("tolerance", [0, 1, 7, 60])
def test_as_of_join(spark, tolerance):
    rng = random.Random(tolerance)

    def generate_rows(count):
        start = datetime(1969, 12, 31, 23, 58)
        return [
            (rng.choice("aab"), start + timedelta(seconds=rng.randrange(300)))
            for _ in range(count)
        ]

    events = [(key, ts, f"e{i}") for i, (key, ts) in enumerate(generate_rows(60))]
    probes = (
        generate_rows(200)
        + [(key, ts) for key, ts, _ in events[:9]]
        + [("c", events[0][1])]
    )

    def find_latest_match(key, ts):
        earliest = ts - timedelta(seconds=tolerance)
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and earliest <= event[1] <= ts
        ]
        return max(candidates, default=(None, None))

    result = as_of_join(
        spark.createDataFrame(probes, "key string, asked timestamp_ntz"),
        spark.createDataFrame(
            events, "key string, happened timestamp_ntz, name string"
        ),
        ["key"],
        "asked",
        "happened",
        tolerance,
    )
    assert_same_rows(
        result.collect(), [(*probe, *find_latest_match(*probe)) for probe in probes]
    )


def test_fits_broadcast_accounts_for_string_size(spark):
    df = spark.createDataFrame([("x" * 5000, 1), (None, 2)], "name string, number int")
    assert fits_broadcast(df, limit_bytes=6000)
    assert not fits_broadcast(df, limit_bytes=5000)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_hot_and_cold_keys_when_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda table: False)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    df = spark.createDataFrame([(key,) for key in [*"aaaaabbccdx", None]], "key string")
    lookup_df = df.filter("key <> 'x'").groupBy("key").agg(F.count("*").alias("rows"))
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_matches_left_join(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(300).withColumn("key", key)
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "cold")], "key bigint, kind string"
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", spread_by="id", salts=4).collect(),
        skewed_df.join(lookup_df, "key", "left").collect(),
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(499, leaf) for leaf in range(300, 499)],
        (7, 7),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)]
    expected = [
        (node, root) for node, root in components(edges).items() if node != root
    ]
    result = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(result.collect(), expected)


def test_modularity_communities_on_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [
        (a, b, 4) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(start, (start + 6) % 20, 1) for start in range(0, 20, 5)]
    labels = modularity_communities(
        spark.createDataFrame(edges, "a long, b long, weight long")
    )
    communities = labels.groupBy("label").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in communities.collect()) == [
        list(clique) for clique in cliques
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_finds_every_pair(spark, threshold):
    rng = random.Random(3)
    sets = [
        (set_id, rng.choice("xxy"), rng.sample("abcdefghijkl", rng.randint(1, 11)))
        for set_id in range(200)
    ]
    expected = [
        (a[0], b[0], float(jaccard(a[2], b[2])))
        for a, b in itertools.combinations(sets, 2)
        if a[1] == b[1] and jaccard(a[2], b[2]) >= threshold
    ]
    df = spark.createDataFrame(sets, "set_id long, shelf string, tokens array<string>")
    actual = find_similar_sets(df, "shelf", threshold, sets_per_task=10).collect()
    assert expected
    assert_same_rows([(*sorted(row[:2]), row.similarity) for row in actual], expected)
