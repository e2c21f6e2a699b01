"""DataFrame and column helpers shared by the operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    transform,
    when,
)

from tillroll.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Catalyst inlines a column into the lambda that uses it, which would, for example, re-split a
    text for each of its words. Lambda variables are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame) -> str:
    """Generate a column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def with_rewritten_text(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Return the rows that `rewrite` keeps, with `text` updated and other columns preserved.

    `rewrite` receives `text` and `input_cols`, and may add columns of any name. If `n_chars`
    exists, it is recomputed for rows whose text changed.
    """
    rewritten = rewrite(docs.select("text", *input_cols, struct("*").alias("row")))
    row, text = col("row"), col("text")
    updated = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(
        inline(array(when(text != row["text"], updated).otherwise(row)))
    )


def with_lookup(
    df: DataFrame,
    output_col: str,
    join_key: Column,
    lookup_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join `lookup_df` on its `key`, adding its `value` as `output_col` (null if unmatched).

    Keys in `lookup_df` must be unique. It is materialized, and broadcast only if its measured size
    is within `broadcast_bytes`. Larger tables use a shuffle join, where adaptive query execution
    handles skewed keys.
    """
    entries = materialize(lookup_df.select(struct("key", "value").alias(output_col)))
    if (
        entries.agg(F.sum(octet_length(to_json(output_col)))).first()[0] or 0
    ) <= broadcast_bytes:
        entries = broadcast(entries)
    return df.join(entries, join_key == col(output_col)["key"], "left").withColumn(
        output_col, col(output_col)["value"]
    )
