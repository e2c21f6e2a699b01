"""Row numbers, running totals, deduplication and top-N, without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillroll.functions.columns import ColumnOrName
from tillroll.scratch import materialize

RANGE_BYTES = 8 * 1024 * 1024
RANGE_ROWS = 10_000


def number_records(lines: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add a 1-based `line_no` within each `file_name`, ordered by `byte_offset`.

    No task sorts more than `range_bytes` of one file.
    """
    bucketed = lines.withColumn("_range", F.expr(f"byte_offset div {range_bytes}"))
    return _accumulate_across_ranges(
        bucketed, "file_name", ["byte_offset"], {"line_no": lit(1)}
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    range_rows: int = RANGE_ROWS,
    **measures: Column,
) -> DataFrame:
    """Add a running sum of each measure, grouped by `keys`. Summing 1 gives a row number.

    `order_by` must be unique within a group. Sorted rows are split into ranges of at most
    `range_rows` and materialised, because a sort's partition boundaries can vary between runs.
    """
    range_id = F.expr(f"monotonically_increasing_id() div {range_rows}")
    bucketed = rows.orderBy(*keys, *order_by).withColumn("_range", range_id)
    # Wrap the group keys in a struct to make the join null-safe.
    keyed = materialize(bucketed).withColumn("_group", struct(*keys))
    return _accumulate_across_ranges(keyed, "_group", order_by, measures).drop("_group")


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. `displaced` counts dropped rows."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(struct(*order_by, *other_cols)).alias("_first"),
            (count("*") - 1).alias("displaced"),
        )
        .select(*keys, "_first.*", "displaced")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _accumulate_across_ranges(
    bucketed: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    measures: dict[str, Column],
) -> DataFrame:
    """Compute running sums per `_range`, offset by the totals of the group's preceding ranges."""
    keys = [key, "_range"]
    preceding = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    offsets = (
        bucketed.groupBy(*keys)
        .agg(*[F.sum(expr).alias(offset_cols[name]) for name, expr in measures.items()])
        .withColumns(
            {
                c: coalesce(F.sum(c).over(preceding), lit(0))
                for c in offset_cols.values()
            }
        )
    )
    return (
        bucketed.withColumns(
            {name: F.sum(expr).over(running) for name, expr in measures.items()}
        )
        .join(offsets, keys)
        .withColumns({name: col(name) + col(offset_cols[name]) for name in measures})
        .drop("_range", *offset_cols.values())
    )
