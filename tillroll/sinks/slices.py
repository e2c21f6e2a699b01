"""Read and write reports as partitioned, headerless, unquoted TSV.

A slice is one output partition, such as a buyer flag and a category. Its values are stored in the
path (`buyer_sex=1/category=...`) rather than in the lines. Names, months and hours may contain
tabs, so the text does not always round-trip and each slice is also stored as Parquet in `_rows`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tillroll import files
from tillroll.scratch import cached
from tillroll.session import run_concurrently
from tillroll.sinks.tables import replace_output, replace_partitions
from tillroll.sources.literals import empty_table, literal_table

Slice = tuple[str, ...]

# The leading underscore makes text readers skip this directory.
ROWS_FOLDER = "_rows"


@dataclass(frozen=True, eq=False)
class TextLayout:
    """The partition columns, sort columns and line expression of a text report."""

    folders: tuple[str, ...]
    order: tuple[str, ...]
    line: Column


def tab_separated_line(columns: Sequence[str]) -> Column:
    """Concatenate columns with tabs, rendering nulls as empty strings.

    Spark's CSV writer would trim spaces, escape quotes and quote empty strings.
    """
    string_cols = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return concat_ws("\t", *string_cols)


def sort_report(report: DataFrame, layout: TextLayout) -> DataFrame:
    """Rebalance and sort rows so that each output file is in byte order.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    rebalanced_df = report.hint("rebalance", *layout.folders)
    return rebalanced_df.sortWithinPartitions(*layout.folders, *layout.order)


def write_report(report: DataFrame, path: str, layout: TextLayout) -> None:
    """Overwrite the entire report at `path`."""
    with cached(report.hint("rebalance", *layout.folders)) as df:
        replace_output(_format_sorted_lines(df, layout), path, "text", *layout.folders)
        df.write.partitionBy(*layout.folders).parquet(f"{path}/{ROWS_FOLDER}")


def write_slices(report: DataFrame, path: str, layout: TextLayout) -> None:
    """Overwrite the partitions present in `report`, leaving all others unchanged."""
    _replace(report, path, layout, None)


def replace_slices(
    report: DataFrame,
    path: str,
    layout: TextLayout,
    slices: DataFrame | Sequence[Slice],
) -> None:
    """Overwrite exactly the partitions in `slices`, a list or a DataFrame of any size.

    Unlike `write_slices`, this also truncates partitions that no longer have any rows.
    """
    if not isinstance(slices, DataFrame):
        slices = slices_to_dataframe(report.sparkSession, layout.folders, slices)
    _replace(
        report.join(slices, list(layout.folders), "left_semi"), path, layout, slices
    )


def slices_to_dataframe(
    spark: SparkSession, columns: Sequence[str], slices: Sequence[Slice]
) -> DataFrame:
    """Validate a list of slices and convert it to a DataFrame."""
    for values in slices:
        slice_folder("", columns, values)
    return literal_table(spark, columns, slices)


def read_rows(
    spark: SparkSession, path: str, partition_by: Sequence[str], schema: str
) -> DataFrame:
    """Read a report's lossless Parquet copy, with the partition columns followed by `schema`."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    partition_fields = [f"{name} string" for name in partition_by]
    empty_df = empty_table(spark, ", ".join([*partition_fields, schema]))
    if not files.exists(spark, parquet_path := f"{path}/{ROWS_FOLDER}"):
        return empty_df
    df = spark.read.schema(empty_df.schema).parquet(files.literal_pattern(parquet_path))
    return df.select(empty_df.columns)


def read_slices(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read text output as a `line` column plus string partition columns."""
    schema = ", ".join(f"{name} string" for name in ("line", *partition_by))
    if partition_by and not files.count_children(spark, path, f"{partition_by[0]}=*"):
        if not files.exists(spark, path):
            raise FileNotFoundError(path)
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(files.literal_pattern(path))


def slice_folder(path: str, columns: Sequence[str], values: Slice) -> str:
    """Return the partition directory for a slice."""
    if not values or not all(values):
        raise ValueError(
            f"a slice needs a value for each of {', '.join(columns)}: {values!r}"
        )
    pairs = zip(columns, values, strict=True)
    return "/".join(
        [path, *(files.partition_folder(name, value) for name, value in pairs)]
    )


def _replace(
    report: DataFrame, path: str, layout: TextLayout, slices: DataFrame | None
) -> None:
    if not (partition_by := layout.folders):
        raise ValueError("a layout without folders has no slices; use write_report")
    with cached(report.hint("rebalance", *partition_by)) as df:
        run_concurrently(
            report.sparkSession,
            lambda: replace_partitions(
                _format_sorted_lines(df, layout), path, "text", partition_by, slices
            ),
            lambda: replace_partitions(
                df, f"{path}/{ROWS_FOLDER}", "parquet", partition_by, slices
            ),
        )


def _format_sorted_lines(df: DataFrame, layout: TextLayout) -> DataFrame:
    sorted_df = df.sortWithinPartitions(*layout.folders, *layout.order)
    return sorted_df.select(*layout.folders, layout.line.alias("line"))
