"""An exact similarity self-join on token sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.scratch import materialize

SETS_PER_TASK = 2_000


def find_similar_sets(
    sets: DataFrame,
    blocking_key: str,
    threshold: Fraction,
    sets_per_task: int = SETS_PER_TASK,
) -> DataFrame:
    """Find the pairs of sets in each block with a Jaccard similarity of at least `threshold`.

    `sets` is a materialized table of `set_id`, the `blocking_key` column and non-empty, distinct
    `tokens`. The result has `left_id`, `right_id` and `similarity`.

    Candidates come from prefix filtering: with tokens sorted by ascending frequency, two similar
    sets must share a prefix token, so frequent tokens generate no pairs. Length and positional
    filters prune the candidates before exact verification (Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", 2008). The join key is salted in proportion to each
    token's frequency to reduce skew.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(_prefix_tokens(sets, blocking_key, threshold))
    num_salts = ceil(col("frequency") / sets_per_task)
    smaller = prefixes.filter(
        _meets_threshold(col("remaining"), 2 * min_overlap_ratio, col("size"))
    ).select(
        blocking_key,
        "token",
        explode(sequence(lit(0), num_salts - 1)).alias("task"),
        struct("size", "set_id").alias("left"),
        col("remaining").alias("left_remaining"),
    )
    larger = prefixes.select(
        blocking_key,
        "token",
        pmod(xxhash64("set_id"), num_salts).alias("task"),
        struct("size", "set_id").alias("right"),
        col("remaining").alias("right_remaining"),
    )
    left_size = col("left.size")
    right_size = col("right.size")
    candidates = (
        smaller.join(larger, [blocking_key, "token", "task"])
        .filter(col("left") < col("right"))
        .filter(_meets_threshold(left_size, threshold, right_size))
        .filter(
            _meets_threshold(
                least("left_remaining", "right_remaining"),
                min_overlap_ratio,
                left_size + right_size,
            )
        )
        .select(
            col("left.set_id").alias("left_id"), col("right.set_id").alias("right_id")
        )
        .distinct()
    )
    tokens = sets.select("set_id", "tokens")
    overlap = array_size(array_intersect("left_tokens", "right_tokens"))
    total_size = array_size("left_tokens") + array_size("right_tokens")
    return (
        candidates.join(tokens.toDF("left_id", "left_tokens"), "left_id")
        .join(tokens.toDF("right_id", "right_tokens"), "right_id")
        .filter(_meets_threshold(overlap, min_overlap_ratio, total_size))
        .select(
            "left_id",
            "right_id",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _prefix_tokens(
    sets: DataFrame, blocking_key: str, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: its rarest tokens, while `remaining` can still meet `threshold`."""
    occurrences = sets.select(blocking_key, "set_id", explode("tokens").alias("token"))
    frequencies = occurrences.groupBy(blocking_key, "token").agg(
        F.count("*").alias("frequency")
    )
    ordered = (
        occurrences.join(materialize(frequencies), [blocking_key, "token"])
        .groupBy(blocking_key, "set_id")
        .agg(sort_array(collect_list(struct("frequency", "token"))).alias("ordered"))
        .withColumn("size", array_size("ordered"))
    )
    return (
        ordered.select(
            blocking_key,
            "set_id",
            "size",
            posexplode("ordered").alias("position", "entry"),
        )
        .withColumn("remaining", col("size") - col("position"))
        .select(blocking_key, "set_id", "size", "remaining", "entry.*")
        .filter(
            _meets_threshold(col("remaining"), threshold, col("size"))
            & (col("frequency") > 1)
        )
    )


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    return (
        count.cast("bigint") * ratio.denominator
        >= total.cast("bigint") * ratio.numerator
    )
