"""Logistic regression with weights stored in a table, so it scales to any number of features.

Receipts have a `receipt_id` and distinct feature ids in `clues`. Training examples also have a
zero-based `label`. Only the weights of common features are collected to the driver; the rest are
looked up with a join.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    size,
    struct,
    when,
    zeroifnull,
)

from tillroll.scratch import borrowed_table, materialize, release
from tillroll.session import ship_library

# Feature id added to every receipt. It is the only feature that is not regularized.
_INTERCEPT = -1


class FeatureWeights:
    """Fits weights for all features, warm-starting from a `model` trained on the `common` ones."""

    def __init__(
        self, model: LogisticRegressionModel, common: Sequence[int], variance: float
    ):
        self._common = pa.array([*common, _INTERCEPT], pa.int32())
        self._start = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
        self._labels = model.numClasses
        self._variance = variance
        # In binary classification, only the positive class has weights.
        self._weighted = range(self._labels - len(self._start), self._labels)

    def fit(self, examples: DataFrame, tolerance: float) -> DataFrame:
        """Fit all weights jointly by conjugate gradient and return them as a materialized table.

        Iterates until the relative change in loss is at most `tolerance`.
        """
        grad_norm_sq = sum(col(f"slope{k}") ** 2 for k in self._weighted) / col(
            "curvature"
        )
        best_loss = best_norm_sq = math.inf
        with borrowed_table(self._with_rare(examples)) as examples:
            weights = best = materialize(self._first_weights(examples))
            while True:
                candidate = materialize(self._with_slopes(examples, weights))
                loss, norm_sq = candidate.agg(
                    F.sum("loss"), F.sum(grad_norm_sq)
                ).first()
                if abs(best_loss - loss) <= tolerance * loss or not norm_sq:
                    release(best)
                    return candidate
                if loss < best_loss:
                    release(best)
                    with_directions = self._with_moves(
                        candidate, norm_sq / best_norm_sq
                    )
                    step_size = self._newton_step(examples, with_directions)
                    best, best_loss, best_norm_sq = candidate, loss, norm_sq
                else:
                    release(candidate)
                    step_size /= 2
                weights = with_directions.withColumns(
                    {
                        f"weight{k}": col(f"weight{k}") + step_size * col(f"move{k}")
                        for k in self._weighted
                    }
                )

    def score(self, receipts: DataFrame, weights: DataFrame) -> DataFrame:
        """Add the class probabilities as the array column `learned`."""
        scored = self._with_chances(self._with_rare(receipts), weights)
        probs = array(*[f"chance{k}" for k in range(self._labels)])
        return scored.select(*receipts.columns, probs.alias("learned"))

    def _names(self, prefix: str) -> list[str]:
        return [f"{prefix}{k}" for k in self._weighted]

    def _precision(self) -> Column:
        return (col("clue") != _INTERCEPT).cast("double") / self._variance

    def _with_rare(self, receipts: DataFrame) -> DataFrame:
        """Append the intercept to `clues` and list the features outside the common set in `rare`."""
        common = self._common

        def filter_rare(features: pa.Array) -> pa.Array:
            is_rare = ~pc.is_in(features.flatten(), common).to_numpy(
                zero_copy_only=False
            )
            offsets = np.searchsorted(
                _parent_indices(features)[is_rare], np.arange(len(features) + 1)
            )
            return pa.ListArray.from_arrays(offsets, features.flatten().filter(is_rare))

        ship_library(receipts.sparkSession)
        receipts = receipts.withColumn("clues", array_append("clues", _INTERCEPT))
        return receipts.withColumn(
            "rare", arrow_udf(filter_rare, "array<int>")("clues")
        )

    def _first_weights(self, examples: DataFrame) -> DataFrame:
        initial = pa.table(
            {"clue": self._common} | dict(zip(self._names("weight"), self._start))
        )
        common = examples.sparkSession.createDataFrame(initial).withColumn(
            "is_common", lit(True)
        )
        rare = examples.select(
            explode("rare").alias("clue"), lit(False).alias("is_common")
        )
        return (
            common.unionByName(rare.distinct(), allowMissingColumns=True)
            .fillna(0.0, self._names("weight"))
            .withColumns(dict.fromkeys(self._names("move"), lit(0.0)))
        )

    def _with_slopes(self, examples: DataFrame, weights: DataFrame) -> DataFrame:
        """Add each feature's gradients (`slope{k}`), `curvature` and contribution to the `loss`."""
        label = col("label")
        precision = self._precision()
        probs = {k: col(f"chance{k}") for k in self._weighted}
        one_hot = {k: (label == k).cast("double") for k in self._weighted}
        weight = {k: col(f"weight{k}") for k in self._weighted}
        terms = {f"slope{k}": probs[k] - one_hot[k] for k in self._weighted} | {
            "curvature": sum(p * (1 - p) for p in probs.values()) / (self._labels - 1),
            "loss": col("log_total")
            - sum(one_hot[k] * weight[k] for k in self._weighted),
        }
        sums = (
            self._with_chances(examples, weights)
            .withColumns(terms)
            .select(explode("clues").alias("clue"), *terms)
            .groupBy("clue")
            .agg(*[F.sum(name).alias(name) for name in terms])
        )
        penalty = precision / 2 * sum(value**2 for value in weight.values())
        regularized = {
            f"slope{k}": col(f"slope{k}") + precision * weight[k] for k in weight
        } | {
            "curvature": col("curvature") + 1 / self._variance,
            "loss": when(col("clue") == _INTERCEPT, col("loss")).otherwise(penalty),
        }
        return (
            weights.drop(*terms)
            .join(sums.hint("merge"), "clue")
            .withColumns(regularized)
        )

    def _with_moves(self, weights: DataFrame, momentum: float) -> DataFrame:
        return weights.withColumns(
            {
                f"move{k}": momentum * col(f"move{k}")
                - col(f"slope{k}") / col("curvature")
                for k in self._weighted
            }
        )

    def _newton_step(self, examples: DataFrame, weights: DataFrame) -> float:
        """Return the optimal step size along the search direction, assuming a quadratic loss."""
        directions = {k: col(f"move{k}") for k in self._weighted}
        slope, prior_curvature = weights.agg(
            F.sum(sum(col(f"slope{k}") * d for k, d in directions.items())),
            F.sum(self._precision() * sum(d * d for d in directions.values())),
        ).first()
        mean = sum(col(f"chance{k}") * d for k, d in directions.items())
        mean_square = sum(col(f"chance{k}") * d * d for k, d in directions.items())
        scored = self._with_chances(examples, weights, *self._names("move"))
        return -slope / (
            prior_curvature + scored.agg(F.sum(mean_square - mean * mean)).first()[0]
        )

    def _with_chances(
        self, receipts: DataFrame, weights: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Add softmax probabilities (`chance{k}`) and their log-sum-exp normalizer (`log_total`)."""
        logits = [
            col(f"weight{k}") if k in self._weighted else lit(0.0)
            for k in range(self._labels)
        ]
        max_logit = col("highest")
        log_sum_exp = col("log_total")
        return (
            _with_weight_sums(receipts, weights, [*self._names("weight"), *extra_cols])
            .withColumn("highest", greatest(*logits))
            .withColumn(
                "log_total", max_logit + log(sum(exp(z - max_logit) for z in logits))
            )
            .withColumns(
                {f"chance{k}": exp(z - log_sum_exp) for k, z in enumerate(logits)}
            )
        )


def _with_weight_sums(
    receipts: DataFrame, weights: DataFrame, names: list[str]
) -> DataFrame:
    """Sum the named `weights` columns per receipt, shuffling only receipts with rare features."""
    common = weights.filter("is_common").select("clue", *names).toArrow()

    def sum_common_weights(features: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(features.flatten(), common["clue"])
            .fill_null(len(common))
            .to_numpy()
        )
        row_indices = _parent_indices(features)
        columns = (np.append(common[name].to_numpy(), 0.0) for name in names)
        sums = [
            np.bincount(row_indices, column[indices], len(features))
            for column in columns
        ]
        return pa.StructArray.from_arrays(sums, names)

    rare_sums = (
        receipts.select("receipt_id", explode("rare").alias("clue"))
        .join(weights.hint("merge"), "clue")
        .groupBy("receipt_id")
        .agg(struct(*[F.sum(name).alias(name) for name in names]).alias("rare_sums"))
    )
    has_rare = size("rare") > 0
    return (
        receipts.filter(has_rare)
        .join(rare_sums.hint("merge"), "receipt_id", "left")
        .unionByName(receipts.filter(~has_rare), allowMissingColumns=True)
        .withColumn(
            "sums",
            arrow_udf(sum_common_weights, weights.select(*names).schema)("clues"),
        )
        .withColumns(
            {
                name: col("sums")[name] + zeroifnull(col("rare_sums")[name])
                for name in names
            }
        )
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
