"""Predict the category of new and uncategorised items from their names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    struct,
)

from tillroll.functions import (
    character_grams,
    filled,
    fold_name,
    null_if_empty,
    sale_date,
)
from tillroll.scratch import materialize

NGRAM_SIZES = (2, 3)
SMOOTHING = 0.05


def item_category_model(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for every item name with no categorised sale before `cutoff`.

    Each known name is one training example, labelled with its most frequent category, so all
    items have equal weight regardless of sales volume.
    """
    is_training = coalesce(filled("category") & (sale_date() < cutoff), lit(False))
    label_counts = (
        records.filter(filled("item_name"))
        .groupBy(
            "item_name",
            null_if_empty("category").alias("label"),
            is_training.alias("known"),
        )
        .count()
    )
    sort_key = struct(~col("known"), isnull("label"), -col("count"), "label")
    names = materialize(
        label_counts.groupBy("item_name")
        .agg(F.max("known").alias("known"), min_by("label", sort_key).alias("label"))
        .withColumn("text", fold_name("item_name"))
    )
    unknown = names.filter(~col("known"))
    predictions = classify_texts(
        names.filter("known"), unknown.select("text").distinct()
    )
    return unknown.join(predictions, "text").select(
        "item_name",
        col("label").alias("recorded_category"),
        col("predicted").alias("predicted_category"),
    )


def classify_texts(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Train naive Bayes on the `label` of `examples` and add `predicted` to distinct `text` values.

    The model is a table of character n-gram counts per label and is applied with a join, so
    neither the vocabulary nor the label set has to fit in memory. A text with no known n-grams
    falls back to the most frequent label.
    """
    counts = materialize(_explode_ngrams(examples).groupBy("gram", "label").count())
    vocab_size = counts.agg(count_distinct("gram")).scalar()
    priors = examples.groupBy("label").agg(log(count("*")).alias("prior"))
    unseen_log_probs = counts.groupBy("label").agg(
        log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size)).alias("floor")
    )
    ngrams = _explode_ngrams(texts)
    lengths = (
        ngrams.join(counts, "gram", "left_semi")
        .groupBy("text")
        .agg(count("*").alias("grams"))
    )
    score = col("prior") + col("grams") * col("floor") + col("evidence")
    best_labels = (
        ngrams.join(counts, "gram")
        .groupBy("text", "label")
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("evidence"))
        .join(priors.join(unseen_log_probs, "label"), "label")
        .join(lengths, "text")
        .groupBy("text")
        # Round so that floating-point summation order does not affect tie-breaking.
        .agg(min_by("label", struct(-F.round(score, 8), "label")).alias("best"))
    )
    majority_label = priors.agg(
        min_by("label", struct(-col("prior"), "label"))
    ).scalar()
    return texts.join(best_labels, "text", "left").select(
        "text", coalesce("best", majority_label).alias("predicted")
    )


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    ngrams = concat(*[character_grams("text", size) for size in NGRAM_SIZES])
    return texts.withColumn("gram", explode(array_distinct(ngrams)))
