"""Significance tests for whether an item sells differently from the rest of its category."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, least, lit, pandas_udf, when

from tillroll.functions import filled, hour_of_day, month_of_year
from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, SEX_FLAGS
from tillroll.operators.filters import filter_category
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordering import RANGE_ROWS, with_running_totals
from tillroll.operators.records import parse_and_drop_invalid
from tillroll.scratch import materialize

_EPSILON = 1e-9


def item_difference_tests(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    min_rows_per_level: int = 5,
) -> DataFrame:
    """Run Pearson's chi-square test on each item against the rest of its category.

    Items are tested by month, hour, sex and age. Each row with positive units is one observation.
    A contingency table is tested if it has two or more levels and both groups average at least
    `min_rows_per_level` observations per level. Multiple testing produces some small p-values by
    chance, so use `q_value`, the false discovery rate. Values below `_EPSILON` are reported as 0.
    """
    level_exprs = {
        "month": month_of_year(),
        "hour": hour_of_day(),
        "sex": when(col("buyer_sex").isin(*SEX_FLAGS), col("buyer_sex")).cast("int"),
        "age": when(col("buyer_age").isin(*AGE_FLAGS), col("buyer_age")).cast("int"),
    }
    sales = parse_and_drop_invalid(
        filter_category(records, categories).where(filled("item_name")), "item_count"
    )
    observed_counts = materialize(
        sales.where(col("item_count") > 0)
        .withColumns(level_exprs)
        .unpivot(["category", "item_name"], list(level_exprs), "breakdown", "level")
        .dropna()
        .groupBy("category", "item_name", "breakdown", "level")
        .count()
    )
    # Both windows have one row per level in each partition.
    category_window = Window.partitionBy("category", "breakdown")
    item_window = Window.partitionBy("category", "breakdown", "item_name")
    marginal_totals = (
        observed_counts.groupBy("category", "breakdown", "level")
        .agg(F.sum("count").alias("level_rows"))
        .withColumns(
            {
                "rows": F.sum("level_rows").over(category_window),
                "levels": count("*").over(category_window),
            }
        )
    )
    total_rows = col("rows")
    item_rows = col("row_count")
    level_rows = col("level_rows")
    share = item_rows / total_rows
    nonzero_cell_terms = F.sum((col("count") - share * level_rows) ** 2 / level_rows)
    zero_cell_terms = share**2 * (total_rows - F.sum(level_rows))
    results = (
        observed_counts.withColumn("row_count", F.sum("count").over(item_window))
        .join(broadcast_if_small(marginal_totals), ["category", "breakdown", "level"])
        .where(
            least(item_rows, total_rows - item_rows)
            >= min_rows_per_level * col("levels")
        )
        .withColumn("degrees", col("levels").cast("int") - 1)
        .where(col("degrees") > 0)
        .groupBy("category", "item_name", "breakdown", "row_count", "degrees", "rows")
        .agg(
            ((nonzero_cell_terms + zero_cell_terms) / share / (1 - share)).alias(
                "chi_square"
            )
        )
        .withColumn("p_value", _chi_square_p_value(col("chi_square"), col("degrees")))
        .drop("rows")
    )
    stat_cols = ("chi_square", "p_value", "q_value")
    return with_q_values(materialize(results)).withColumns(
        {
            name: when(col(name) >= _EPSILON, col(name)).otherwise(0.0)
            for name in stat_cols
        }
    )


def with_q_values(results: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of `p_value` to a materialized table of distinct rows.

    The q-value is the minimum scaled p-value at or after a row's rank. It is computed as a running
    minimum within each bucket of ranks, then combined with the minimum of all later buckets.
    """
    ranked = with_running_totals(
        results, [], ["p_value", *results.columns], place=lit(1)
    )
    scaled_p = col("p_value") * results.count() / col("place")
    bucketed = ranked.withColumn("range", floor(col("place") / range_rows))
    later_bucket_mins = (
        bucketed.groupBy((col("range") - 1).alias("range"))
        .agg(F.min(scaled_p).alias("later"))
        .withColumn("later", F.min("later").over(Window.orderBy(desc("range"))))
    )
    running_min = F.min(scaled_p).over(
        Window.partitionBy("range").orderBy(desc("place"))
    )
    return bucketed.join(later_bucket_mins, "range", "left").select(
        *results.columns, least(running_min, "later").alias("q_value")
    )


def _chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability. Uses a UDF because Spark has no `erfc`."""

    @pandas_udf("double")
    def chi2_survival(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        half_stat = statistics / 2
        p_values = np.sqrt(half_stat).map(math.erfc).where(dofs % 2 == 1, 0.0)
        for k in range(dofs.max() - 1):
            term = half_stat ** (k / 2) * np.exp(-half_stat) / math.gamma(k / 2 + 1)
            p_values += term.where((k < dofs) & ((dofs - k) % 2 == 0), 0.0)
        return p_values.clip(upper=1.0)

    return chi2_survival(statistic, dof)
