"""Predict a buyer's sex or age band from a receipt's items, time and location."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    get,
    lit,
    pmod,
    when,
)

from tillroll.functions import filled, hour_of_day, sale_date, tidy_spaces
from tillroll.layout import AGE_FLAGS, SEX_FLAGS
from tillroll.models import UNTIL_CONVERGED
from tillroll.models.clue_weights import FeatureWeights
from tillroll.scratch import materialize

FEATURE_BUCKETS = 2**24
# Capped because MLlib sends the driver one value per feature and class on every iteration.
MAX_COMMON_FEATURES = 2**15
# Variance of the Gaussian prior on each coefficient, which shrinks rare features towards zero.
PRIOR_VARIANCE = 0.1
TOLERANCE = 1e-4

# MLlib applies its tolerance to the change in loss over this many iterations.
_REFINEMENT_PASSES = 20


def buyer_sex_model(
    records: DataFrame,
    cutoff: date,
    buckets: int = FEATURE_BUCKETS,
    common: int = MAX_COMMON_FEATURES,
) -> DataFrame:
    """Predict the probability of a female buyer for every receipt outside the training set."""
    male, female = SEX_FLAGS
    p_female = get("chances", 1)
    return predict_flag_probabilities(
        records, "buyer_sex", SEX_FLAGS, cutoff, buckets, common
    ).select(
        "receipt_id",
        col("recorded").alias("recorded_sex"),
        p_female.alias("p_female"),
        when(p_female >= 0.5, female).otherwise(male).alias("predicted_sex"),
    )


def buyer_age_model(
    records: DataFrame,
    cutoff: date,
    buckets: int = FEATURE_BUCKETS,
    common: int = MAX_COMMON_FEATURES,
) -> DataFrame:
    """Predict the probability of each age band for every receipt outside the training set."""
    argmax = array_position("chances", array_max("chances")).cast("int")
    return predict_flag_probabilities(
        records, "buyer_age", AGE_FLAGS, cutoff, buckets, common
    ).select(
        "receipt_id",
        col("recorded").alias("recorded_age"),
        *[
            get("chances", index).alias(f"p_{flag}")
            for index, flag in enumerate(AGE_FLAGS)
        ],
        element_at(lit(list(AGE_FLAGS)), argmax).alias("predicted_age"),
    )


def predict_flag_probabilities(
    records: DataFrame,
    label_col: str,
    flags: Sequence[str],
    cutoff: date,
    buckets: int = FEATURE_BUCKETS,
    common: int = MAX_COMMON_FEATURES,
) -> DataFrame:
    """Fit a logistic regression on the labelled receipts before `cutoff` and score all others.

    `chances` holds the class probabilities in the order of `flags`, with add-one smoothing so that
    none is zero. All features are used, however rare, and training stops when the loss converges
    within `TOLERANCE`. Features are hashed into `buckets`, which bounds the size of the model and
    of any one receipt. Storage is sparse, so choose far more buckets than there are items.

    The driver holds the weights of at most `common` features. If there are more, the fit on the
    most frequent ones warm-starts a fit on all features, whose weights are stored in a table.
    """
    receipts = materialize(
        _extract_receipt_features(records, label_col, flags, cutoff, buckets)
    )
    training = receipts.filter("for_training")
    class_counts = dict(training.groupBy("recorded").count().collect())
    holdout = receipts.filter(~col("for_training"))
    scored, probs = _fit_and_score(training, holdout, class_counts, common)
    total = sum(class_counts.values())
    smoothed = [
        (probs.get(flag, lit(0.0)) * total + 1) / (total + len(flags)) for flag in flags
    ]
    return scored.select("receipt_id", "recorded", array(*smoothed).alias("chances"))


def _extract_receipt_features(
    records: DataFrame, label_col: str, flags: Sequence[str], cutoff: date, buckets: int
) -> DataFrame:
    """Return each receipt's hashed features, and its label if all its rows share a valid one."""
    item_cols = {
        "item_clue": tidy_spaces("item_name"),
        "category_clue": col("category"),
    }
    # Unlike item features, these are constant within a receipt, so any row can supply them.
    context_cols = {
        "place_clue": col("store_location"),
        "hour_clue": hour_of_day(),
        "holiday_clue": col("is_holiday"),
    }
    hashed = {
        name: pmod(F.hash(lit(name), value), buckets)
        for name, value in (item_cols | context_cols).items()
    }
    classes = lit(list(flags))
    label_index = (
        coalesce(array_position(classes, col(label_col)), lit(0)).cast("int") - 1
    )
    label = when(
        F.min("position") == F.max("position"), get(classes, F.min("position"))
    )
    features = concat(*map(collect_set, item_cols), array(*map(F.min, context_cols)))
    is_before_cutoff = coalesce(F.min("sale_date") < cutoff, lit(False))
    return (
        records.filter(filled("receipt_id"))
        .withColumns({"sale_date": sale_date(), "position": label_index, **hashed})
        .groupBy("receipt_id")
        .agg(
            features.cast("array<string>").alias("clues"),
            label.alias("recorded"),
            (label.isNotNull() & is_before_cutoff).alias("for_training"),
        )
    )


def _fit_and_score(
    training: DataFrame, holdout: DataFrame, class_counts: dict[str, int], common: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the scored receipts and a probability column for each class seen in training.

    Falls back to the class priors if there are fewer than two classes.
    """
    total = sum(class_counts.values())
    classes = sorted(class_counts)
    priors = {flag: lit(count / total) for flag, count in class_counts.items()}
    if len(classes) < 2:
        return holdout, priors
    vectorizer = CountVectorizer(
        inputCol="clues", outputCol="features", vocabSize=common, binary=True
    ).fit(training)
    label = array_position(lit(classes), col("recorded")) - 1
    examples = vectorizer.transform(training).select("features", label.alias("label"))
    model = LogisticRegression(
        regParam=1 / (PRIOR_VARIANCE * total),
        standardization=False,
        maxIter=UNTIL_CONVERGED,
        tol=TOLERANCE,
    ).fit(examples)
    probs = {flag: get("learned", index) for index, flag in enumerate(classes)}
    vocabulary = vectorizer.vocabulary
    if len(vocabulary) == common:
        features = array_distinct("clues").cast("array<int>").alias("clues")
        full_model = FeatureWeights(model, list(map(int, vocabulary)), PRIOR_VARIANCE)
        examples = training.select("receipt_id", features, label.alias("label"))
        weights = full_model.fit(examples, TOLERANCE / _REFINEMENT_PASSES)
        return (
            full_model.score(
                holdout.select("receipt_id", "recorded", features), weights
            ),
            probs,
        )
    scored = model.transform(vectorizer.transform(holdout))
    return scored.withColumn("learned", vector_to_array("probability")), probs
