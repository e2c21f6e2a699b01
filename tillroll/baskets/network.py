"""Item co-purchase graph, with edges weighted by the number of baskets containing both items."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillroll.baskets.pairs import (
    BLOCK_SIZE,
    build_baskets,
    wide_baskets,
    with_item_details,
)
from tillroll.operators.graph import (
    symmetrize_edges,
    modularity_communities,
    solve_fixed_point,
)
from tillroll.operators.joins import join_totals, salted_join
from tillroll.scratch import materialize


def item_copurchase_rank(
    records: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute weighted PageRank for items co-purchased with at least one other item.

    Baskets with more than `block_size` items are not expanded into pairwise edges. Each is
    represented by one hub node whose value is the mean of its members, which gives identical
    scores.
    """
    baskets = build_baskets(records, set_aside=0, block_size=block_size)
    negative_hub_id = -1 - monotonically_increasing_id()
    hubs = materialize(
        wide_baskets(baskets.blocks, block_size).withColumn("hub", negative_hub_id)
    )
    wide_blocks = baskets.blocks.join(hubs, "receipt_id")
    members = materialize(
        wide_blocks.select("hub", "width", explode("items").alias("item"))
    )
    narrow_baskets = replace(
        baskets, blocks=baskets.blocks.join(hubs, "receipt_id", "left_anti")
    )
    edges = symmetrize_edges(materialize(narrow_baskets.ordinary_pairs()))
    nodes = materialize(_compute_degrees(edges, members))
    coefficients, constants = _build_pagerank_equations(nodes, edges, members, damping)
    # A path through a hub takes two hops but is damped only once, which slows convergence.
    min_width = hubs.agg(F.min("width")).first()[0]
    radius = (
        math.sqrt(damping * min_width / (min_width - 1 + damping))
        if min_width
        else damping
    )
    solution = solve_fixed_point(coefficients, constants, radius, tolerance)
    score = (col("value") * col("strength")).alias("score")
    return (
        nodes.join(solution.withColumnRenamed("node", "item"), "item")
        .join(baskets.items, "item")
        .select("item_name", "neighbours", "strength", score)
    )


def item_communities(
    records: DataFrame, min_pair_count: int = 3, min_lift: int = 2
) -> DataFrame:
    """Detect connected communities from the item pairs that meet `min_pair_count` and `min_lift`.

    Each community is labelled with its lexicographically smallest item name.
    """
    baskets = build_baskets(
        records, set_aside=min_pair_count - 1, min_rows=min_pair_count
    )
    pairs = baskets.frequent_pairs(min_pair_count)
    observed = col("joint_receipts").cast("decimal(18)") * baskets.count
    expected = col("receipts_a").cast("decimal(18)") * col("receipts_b")
    high_lift = pairs.filter(observed >= expected * min_lift)
    edges = high_lift.select("item_name_a", "item_name_b", "joint_receipts").toDF(
        "a", "b", "weight"
    )
    members = modularity_communities(edges).select(
        col("node").alias("item_name"), "label"
    )
    communities = members.groupBy("label").agg(
        F.min("item_name").alias("community"), count("*").alias("community_size")
    )
    return join_totals(members, communities, "label").drop("label")


def _build_pagerank_equations(
    nodes: DataFrame, edges: DataFrame, members: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Build the PageRank coefficients and constants, with score / strength as the unknowns.

    A hub propagates each member's own value back to it along with the other members' values.
    The member's divisor is increased to cancel out this self-loop.
    """
    divisor = col("strength") + damping * col("hubs")
    in_edges = edges.toDF("item", "source", "weight").union(
        members.select("item", "hub", "width")
    )
    coefficients = (
        in_edges.join(nodes, "item")
        .select("item", "source", damping * col("weight") / divisor)
        .union(members.select("hub", "item", 1 / col("width")))
    )
    restart_prob = (1 - damping) / max(nodes.count(), 1)
    constants = nodes.select("item", restart_prob / divisor).union(
        members.select("hub", lit(0.0)).distinct()
    )
    return coefficients.toDF("target", "source", "coefficient"), constants.toDF(
        "node", "constant"
    )


def _compute_degrees(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each connected item's `neighbours`, `strength` and `hubs` count across all baskets.

    Items in exactly the same wide baskets form an equivalence class (`kind`) and reach the same
    items through those baskets, so the self-join pairs classes rather than items. A basket that
    overlaps no other has a single class.
    """
    hub_stats = members.groupBy("item").agg(
        bit_xor(xxhash64("hub")).alias("kind"),
        F.sum(col("width") - 1).alias("strength"),
        count("*").alias("hubs"),
    )
    classes = join_totals(members, hub_stats, "item").groupBy("hub", "kind").count()
    classes_b = classes.toDF("hub", "kind_b", "items_b")
    class_pairs = (
        salted_join(
            classes.toDF("hub", "kind_a", "items_a"),
            classes_b,
            "hub",
            spread_by="kind_a",
        )
        .select("kind_a", "kind_b", "items_b")
        .distinct()
    )
    class_degrees = class_pairs.groupBy(col("kind_a").alias("kind")).agg(
        (F.sum("items_b") - 1).alias("neighbours")
    )
    double_counted_edges = with_item_details(
        edges, hub_stats.select("item", "kind")
    ).join(class_pairs, ["kind_a", "kind_b"], "left_semi")
    metric_cols = ("neighbours", "strength", "hubs")
    return (
        join_totals(hub_stats, class_degrees, "kind")
        .select("item", *metric_cols)
        .union(edges.selectExpr("a", "1", "joint_receipts", "0"))
        .union(double_counted_edges.selectExpr("a", "-1", "0", "0"))
        .groupBy("item")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
