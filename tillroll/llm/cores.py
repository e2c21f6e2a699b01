"""Cores of near-duplicate clusters: sets similar enough to skip pairwise comparison.

Jaccard distance satisfies the triangle inequality, so two sets match if their distances to a shared
centroid sum to at most the distance threshold. One comparison per set then covers all pairs in a
core. Any set can be the centroid: the choice affects performance, never which pairs match.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.columns import BROADCAST_BYTES
from tillroll.llm.shingles import HASH_BITS, SET_KEY
from tillroll.operators.joins import broadcast_if_small, join_totals
from tillroll.scratch import borrowed_table, materialize

MIN_CLUSTER_SIZE = 32

_NUM_MIN_HASHES = 8
_TOKEN_BYTES = 8
# Sets this close to a core's boundary fall back to the join, which uses exact integer comparisons.
_EPSILON = 1e-12


def token_hashes(tokens: Column | str) -> Column:
    """Strip the frequency class from each token in an array, leaving its hash."""
    return transform(tokens, lambda token: token % 2**HASH_BITS)


def find_cores(
    sets: DataFrame, threshold: Fraction, min_load: int, all_linked: bool
) -> DataFrame:
    """Materialize the sets that belong to a core, with a negative `core` ID and without tokens.

    With `all_linked`, every pair in a core meets the similarity `threshold`. Otherwise each set
    meets it with the set closest to the centroid, which still connects the core and allows twice
    the radius.

    A centroid is computed for each `anchor` shared by at least `MIN_CLUSTER_SIZE` sets whose total
    `load` exceeds `min_load`. A set without the anchor finds the centroid through another of its
    min-hashes (`landmarks`). Centroids are broadcast only if their measured size is small enough.
    """
    max_distance = float(1 - threshold) - _EPSILON
    distance = col("distance")
    overlap = size(array_intersect("centre", "tokens"))
    with borrowed_table(
        _index_by_min_hash(_compute_centroids(sets, min_load))
    ) as centroids:
        n_tokens = (
            centroids.agg(F.sum(size("centre") + 2 * _NUM_MIN_HASHES)).first()[0] or 0
        )
        if n_tokens * _TOKEN_BYTES <= BROADCAST_BYTES:
            centroids = broadcast(centroids)
        candidates = materialize(
            sets.withColumn("least", _min_hashes("tokens"))
            .withColumn("landmark", explode_outer("least"))
            .join(centroids, "landmark")
            .filter(col("landmark") == array_min(array_intersect("landmarks", "least")))
            .withColumn(
                "distance", 1 - overlap / (col("size") + size("centre") - overlap)
            )
            .filter(distance <= (max_distance / 2 if all_linked else max_distance))
            .groupBy(*SET_KEY, "node", "copies")
            .agg(F.max(struct("crowd", "distance")).alias("largest"))
            .select(
                *SET_KEY, "node", "copies", "largest.crowd.core", "largest.distance"
            )
        )
    if all_linked:
        return candidates
    min_distances = candidates.groupBy("core").agg(F.min(distance).alias("innermost"))
    connected = join_totals(candidates, min_distances, "core").filter(
        distance + col("innermost") <= max_distance
    )
    return materialize(connected, replacing=candidates)


def core_links(cores: DataFrame) -> DataFrame:
    """Link each `node` to the minimum node in its core.

    `partner` is that minimum (null for itself), and `links` sums the other nodes' `copies`.
    """
    totals = cores.groupBy("core").agg(
        F.min("node").alias("first"), F.sum("copies").alias("total")
    )
    return join_totals(cores, totals, "core").select(
        "node",
        when(col("first") != col("node"), col("first")).alias("partner"),
        (col("total") - col("copies")).alias("links"),
    )


def _min_hashes(tokens_col: str) -> Column:
    return F.slice(sort_array(token_hashes(tokens_col)), 1, _NUM_MIN_HASHES)


def _compute_centroids(sets: DataFrame, min_load: int) -> DataFrame:
    """Compute cluster centroids from the majority tokens of about `MIN_CLUSTER_SIZE` members."""
    cluster_size = col("members")
    clusters = (
        sets.groupBy("anchor")
        .agg(count("*").alias("members"), F.sum("load").alias("crowd_load"))
        .filter((cluster_size >= MIN_CLUSTER_SIZE) & (col("crowd_load") > min_load))
        .withColumn("core", -1 - col("anchor"))
    )
    majority_tokens = F.filter("votes", lambda vote: 2 * vote["count"] > col("voters"))[
        "token"
    ]
    return (
        sets.join(broadcast_if_small(clusters, BROADCAST_BYTES), "anchor")
        .filter(pmod(xxhash64("fingerprint"), cluster_size) < MIN_CLUSTER_SIZE)
        .select(
            struct("members", "core").alias("crowd"), explode("tokens").alias("token")
        )
        .groupBy("crowd", "token")
        .count()
        .groupBy("crowd")
        .agg(
            collect_list(struct("token", "count")).alias("votes"),
            F.max("count").alias("voters"),
        )
        .select("crowd", majority_tokens.alias("centre"))
    )


def _index_by_min_hash(centroids: DataFrame) -> DataFrame:
    """Assign each min-hash (`landmark`) to the largest cluster that has it, one row per hash.

    `landmarks` lists all min-hashes assigned to that cluster.
    """
    return (
        centroids.withColumn("landmark", explode_outer(_min_hashes("centre")))
        .groupBy("landmark")
        .agg(F.max("crowd").alias("crowd"), max_by("centre", "crowd").alias("centre"))
        .withColumn(
            "landmarks", collect_list("landmark").over(Window.partitionBy("crowd"))
        )
    )
