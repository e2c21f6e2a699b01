"""Graph algorithms built on iterative joins and aggregations, without collecting adjacency lists."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import join_totals
from tillroll.scratch import cached, materialize, release
from tillroll.session import fixed_partitions

_STEPS_PER_CHECKPOINT = 6
_ENTRIES_PER_TASK = 200_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (`a`, `b`) edge in both directions, preserving its other columns."""
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    other_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.select(inline(array(struct("a", "b"), reversed_edge)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its connected component.

    Returns `node` and `component`, omitting nodes that map to themselves. The number of
    iterations is logarithmic in the longest path, using the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph = materialize(graph.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)), replacing=graph)
    return graph.toDF("node", "component")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a community `label` by greedy modularity optimisation.

    `edges` has columns `a`, `b` and `weight`. Every node starts in its own community. In each
    iteration, a community merges into the neighbour with the highest modularity gain, provided
    that neighbour ranks higher and has no merge target itself. The graph is then contracted.
    Similarly sized communities are ranked by a hash of their label and the iteration, so even a
    long chain shrinks by a constant fraction each time. Iteration stops when no merge improves
    modularity. Merges follow edges, so each community is connected. The result is deterministic.
    """
    graph = initial_graph = materialize(symmetrize_edges(edges))
    labels = graph.select(col("a").alias("node"), col("a").alias("label")).distinct()
    total_volume = graph.agg(F.sum("weight")).first()[0]
    history = []
    while not (
        merges := materialize(_find_best_merges(graph, total_volume, len(history)))
    ).isEmpty():
        labels = _relabel(labels, "label", merges)
        contracted = _relabel(_relabel(graph, "a", merges), "b", merges)
        contracted = contracted.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        graph = materialize(contracted, replacing=graph if history else None)
        history.append(merges)
    labels = materialize(labels.select("node", "label"))
    release(initial_graph, graph, merges, *history)
    return labels


def salt_sources(entries: DataFrame, entries_per_salt: int) -> DataFrame:
    """Add a `salt` that spreads each `source`'s entries evenly, and its salt count as `salts`."""
    num_salts = ceil(count("*") / entries_per_salt).alias("salts")
    hot_sources = entries.groupBy("source").agg(num_salts).filter("salts > 1")
    return (
        join_totals(entries, hot_sources, "source", "left")
        .fillna(1, "salts")
        .withColumn("salt", pmod(xxhash64("target"), "salts"))
    )


def solve_fixed_point(
    coefficients: DataFrame,
    constants: DataFrame,
    spectral_radius: float,
    tolerance: float,
    entries_per_salt: int = 50_000,
) -> DataFrame:
    """Solve `x = constant + M x` and return `node` and `value`.

    `coefficients` holds M as `target`, `source` and `coefficient`, and `constants` holds `node`
    and `constant` for every node. M's eigenvalues must be real and at most `spectral_radius` in
    magnitude, as they are for a damped random walk on an undirected graph. Chebyshev acceleration
    then scales the error by `tolerance` in a known number of steps, about a quarter of what plain
    iteration takes, with no convergence checks. A source with more than `entries_per_salt`
    entries is salted across several tasks, and its value is replicated to each.
    """
    # A self-loop on each node carries its constant and last two values between iterations.
    self_loops = constants.select(
        col("node").alias("target"), col("node").alias("source"), "constant"
    )
    entries = coefficients.unionByName(self_loops, allowMissingColumns=True)
    entries = materialize(salt_sources(entries, entries_per_salt))
    num_entries, max_salts = entries.agg(count("*"), F.max("salts")).first()
    # Without salting, each step's output is already partitioned by the next step's join key.
    keys = ["source"] if max_salts == 1 else ["source", "salt"]
    state = checkpoint = entries.dropna(subset=["constant"]).selectExpr(
        "source",
        "constant AS value",
        "0D AS previous",
        "2D AS weight",
        "salts AS copies",
    )
    exploded_salts = explode(sequence(lit(0), col("copies") - 1))
    state_aggs = _chebyshev_step(spectral_radius)
    convergence_rate = (1 - math.sqrt(1 - spectral_radius**2)) / spectral_radius
    spark = entries.sparkSession
    num_partitions = num_entries // _ENTRIES_PER_TASK + 2
    with fixed_partitions(spark, num_partitions), cached(
        entries.repartition(*keys)
    ) as matrix:
        for step in range(1, math.ceil(math.log(tolerance / 2, convergence_rate))):
            values = (
                state.withColumn("salt", exploded_salts) if "salt" in keys else state
            )
            joined = matrix.join(values.hint("shuffle_hash"), keys)
            state = joined.groupBy(col("target").alias("source")).agg(*state_aggs)
            if step % _STEPS_PER_CHECKPOINT == 0:
                state = checkpoint = materialize(state, replacing=checkpoint)
        solution = materialize(state.select(col("source").alias("node"), "value"))
    release(entries, checkpoint)
    return solution


def _chebyshev_step(spectral_radius: float) -> list[Column]:
    """Build the aggregates for a node's next state, over matrix entries joined to source states."""
    is_self = col("constant").isNotNull()
    # The weight changes each step. Using a column instead of a literal lets steps reuse codegen.
    weight = 1 / (1 - spectral_radius**2 / 4 * col("weight"))
    term = when(
        is_self, weight * col("constant") + (1 - weight) * col("previous")
    ).otherwise(weight * col("coefficient") * col("value"))
    return [
        F.sum(term).alias("value"),
        F.max(when(is_self, col("value"))).alias("previous"),
        F.max(weight).alias("weight"),
        F.max(when(is_self, col("salts"))).alias("copies"),
    ]


def _find_best_merges(graph: DataFrame, total_volume: int, iteration: int) -> DataFrame:
    """Select merges by modularity gain. Scores are symmetric, so the best candidate always merges."""

    def build_rank_key(node: str, volume: str) -> Column:
        size_bucket = floor(log2(volume))
        return struct(
            size_bucket, xxhash64(node, lit(iteration)), col(node).alias("node")
        )

    volumes = graph.groupBy("a").agg(F.sum("weight"))
    gain = (
        col("weight") - col("volume_a").cast("double") * col("volume_b") / total_volume
    )
    tie_break = xxhash64(least("a", "b"), greatest("a", "b"))
    candidates = (
        graph.filter(col("a") != col("b"))
        .transform(join_totals, volumes.toDF("b", "volume_b"), "b")
        .transform(join_totals, volumes.toDF("a", "volume_a"), "a")
        .filter(gain > 0)
        .groupBy("a", "volume_a")
        .agg(F.max(struct(gain, tie_break, "volume_b", "b")).alias("best"))
        .filter(
            build_rank_key("a", "volume_a") < build_rank_key("best.b", "best.volume_b")
        )
        .select(col("a").alias("mover"), col("best.b").alias("host"))
    )
    return candidates.join(
        candidates.select(col("mover").alias("host")), "host", "left_anti"
    )


def _relabel(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges.withColumnRenamed("mover", column), column, "left")
    return joined.withColumn(column, coalesce("host", column)).drop("host")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = join_totals(edges, min_neighbors, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_totals(edges, min_neighbors, "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
