"""Topic modelling of baskets to identify shopping missions (types of shopping trip).

A receipt's terms are its categories and its daypart. A mission is a distribution over terms,
and each receipt draws its terms from its own mixture of missions (probabilistic latent semantic
analysis, Hofmann 1999). Receipts are so short that most have duplicate term sets, so the model
is fitted on the distinct term sets, weighted by receipt count. MLlib's LDA does not support
sample weights, and on such short documents it tends to collapse to a single topic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    arrow_udf,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    get,
    lit,
    sort_array,
    when,
)

from tillroll.functions import filled, hour_of_day
from tillroll.operators.joins import broadcast_if_small
from tillroll.scratch import cached, materialize
from tillroll.sinks.tables import write_table

# Start hour of each daypart. Night wraps past midnight until morning.
DAYPARTS = {"morning": 5, "midday": 11, "afternoon": 14, "evening": 18, "night": 22}

_MIXTURE_PRIOR = 0.05
_TERM_PRIOR = 0.01
_MIXTURE_ITERATIONS = 10
# During seed selection, a receipt is down-weighted by this factor per earlier seed it contains.
_COVERED_WEIGHT = 0.25


def shopping_missions(
    records: DataFrame, missions_path: str, missions: int = 6, tolerance: float = 0.005
) -> DataFrame:
    """Return each receipt's mission mixture (`mix`) and its dominant mission.

    Each mission's top terms are written to `missions_path`. A receipt with no terms gets a
    uniform mixture and no dominant mission. Fitting stops once every term weight changes by less
    than `tolerance`. Every category is a term, so the model has one weight per category and mission.
    """
    vocabulary, receipts = _extract_receipt_terms(records.filter(filled("receipt_id")))
    weights = _fit(receipts, len(vocabulary), missions, tolerance)
    summary = _describe_missions(weights, vocabulary)
    write_table(
        records.sparkSession.createDataFrame(summary).coalesce(1), missions_path
    )
    infer = _make_inference_fn(weights)

    @arrow_udf("array<double>")
    def infer_mixture(terms: pa.Array) -> pa.Array:
        mixtures = infer(terms)[0]
        return pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * missions, mixtures.ravel()
        )

    top_mission = array_position("mix", array_max("mix")).cast("int")
    mission_no = when(array_size("terms") > 0, top_mission)
    mission_names = lit(summary["mission_name"].to_pylist())
    return receipts.withColumn("mix", infer_mixture("terms")).select(
        "receipt_id",
        mission_no.alias("mission_no"),
        element_at(mission_names, mission_no).alias("mission_name"),
        "mix",
    )


def _extract_receipt_terms(records: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the vocabulary and each receipt's `terms` as sorted vocabulary indices."""
    categories = records.filter(filled("category")).select("category").distinct()
    names = sorted(categories.toArrow()["category"].to_pylist())
    category_index = records.sparkSession.createDataFrame(
        pa.table(
            {
                "category": pa.array(names, pa.string()),
                "position": np.arange(len(names)),
            }
        )
    )
    terms = concat(collect_set("position"), collect_set(len(names) + _daypart_number()))
    return [*names, *DAYPARTS], materialize(
        records.join(broadcast_if_small(category_index), "category", "left")
        .groupBy("receipt_id")
        .agg(sort_array(terms).alias("terms"))
    )


def _daypart_number() -> Column:
    hours_since_start = (np.arange(24)[:, None] - list(DAYPARTS.values())) % 24
    return get(lit(hours_since_start.argmin(axis=1).tolist()), hour_of_day())


def _fit(
    receipts: DataFrame, term_count: int, missions: int, tolerance: float
) -> np.ndarray:
    """Fit the term-by-mission weight matrix using expectation maximisation."""
    term_set_counts = receipts.filter(array_size("terms") > 0).groupBy("terms").count()
    num_partitions = receipts.sparkSession.sparkContext.defaultParallelism
    with cached(term_set_counts.repartition(num_partitions)) as term_sets:
        weights = _initialize_weights(term_sets, term_count, missions)
        while True:
            counts = _expected_counts(term_sets, weights) + _TERM_PRIOR
            previous_weights, weights = weights, counts / counts.sum(axis=0)
            if np.abs(weights - previous_weights).max() < tolerance:
                return weights


def _initialize_weights(
    term_sets: DataFrame, term_count: int, missions: int
) -> np.ndarray:
    """Seed each mission with the most frequent unused term, down-weighting covered receipts."""
    weights = np.full((term_count, missions), 1 / term_count)
    seed_terms: list[int] = []
    for mission in range(missions):
        seed_count = array_size(F.filter("terms", lambda term: term.isin(seed_terms)))
        seed = (
            term_sets.select(
                explode("terms").alias("term"), "count", seed_count.alias("covered")
            )
            .filter(~F.col("term").isin(seed_terms))
            .groupBy("term")
            .agg(
                F.sum(F.col("count") * _COVERED_WEIGHT ** F.col("covered")).alias(
                    "promise"
                )
            )
            .orderBy(desc("promise"), "term")
            .first()
        )
        if seed:
            seed_terms.append(seed.term)
            weights[seed.term, mission] += 1
    return weights / weights.sum(axis=0)


def _expected_counts(term_sets: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the expected count of each term per mission across all receipts (E-step)."""
    infer = _make_inference_fn(weights)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in batches:
            receipt_counts = (
                batch["count"].take(batch["terms"].value_parent_indices()).to_numpy()
            )
            batch_counts = infer(batch["terms"])[1] * receipt_counts[:, None]
            np.add.at(counts, batch["terms"].flatten().to_numpy(), batch_counts)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "credit": counts.flat[nonzero_indices]}
        )

    partial_counts = term_sets.mapInArrow(count_partition, "cell bigint, credit double")
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("credit").alias("credit")).toArrow()
    )
    counts = np.zeros_like(weights)
    counts.flat[totals["cell"].to_numpy()] = totals["credit"].to_numpy()
    return counts


def _make_inference_fn(
    weights: np.ndarray,
) -> Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that infers per-receipt mixtures and per-term mission responsibilities."""

    def infer(terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        receipt_indices = terms.value_parent_indices().to_numpy()
        likelihoods = weights[terms.flatten().to_numpy()]
        mixtures = np.ones((len(terms), weights.shape[1]))
        for _ in range(_MIXTURE_ITERATIONS):
            responsibilities = likelihoods * mixtures[receipt_indices]
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            counts = [
                np.bincount(receipt_indices, col, len(terms))
                for col in responsibilities.T
            ]
            mixtures = np.column_stack(counts) + _MIXTURE_PRIOR
        return mixtures / mixtures.sum(axis=1, keepdims=True), responsibilities

    return infer


def _describe_missions(weights: np.ndarray, vocabulary: list[str]) -> pa.Table:
    top_indices = np.argsort(-weights.T, kind="stable")[:, :10]
    terms = [[vocabulary[index] for index in indices] for indices in top_indices]
    return pa.table(
        {
            "mission_no": pa.array(range(1, len(terms) + 1), pa.int32()),
            "mission_name": [" + ".join(names[:3]) for names in terms],
            "terms": terms,
            "weights": np.take_along_axis(weights.T, top_indices, axis=1).tolist(),
        }
    )
