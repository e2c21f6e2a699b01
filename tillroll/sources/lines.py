"""Readers for headerless UTF-8 receipt files.

A delivered file is normally one physical file. A very large one may instead be a directory,
`file_name=<name>`, of chunks ordered by path. Files are identified by name alone, so jobs that
record file names reject duplicate names in different directories.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tillroll.files import Paths, as_path_list
from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.joins import broadcast_if_small
from tillroll.scratch import materialize
from tillroll.session import session_settings

_SPLIT_KEYS = ("file_path", "file_block_start")


class AmbiguousFileError(ValueError):
    """Raised when different input files have the same name."""


def read_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read a file, directory or glob pattern as `file_path` and `raw_line`."""
    return _scan(spark, path).select("_metadata.file_path", "raw_line")


def read_numbered_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read `file_name`, `line_no` and `raw_line`, numbering each file's lines from 1.

    A first pass counts the lines in each input split. A line's number is its position within its
    split plus the line count of the preceding splits, so the text is never sorted and each split
    can be processed in parallel. Evaluate the result within `fixed_file_splits`; if the splits
    change between passes, the job fails rather than assigning incorrect line numbers.
    """
    lines = _scan_with_positions(spark, path)
    return _assign_line_numbers(lines, _compute_split_offsets(_position_ranges(lines)))


def read_lines_with_matches(
    spark: SparkSession, path: Paths, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `read_numbered_lines` and the subset matching `predicate`.

    Matches should be few: the counting pass keeps each as its own group to avoid an extra scan.
    """
    lines = _scan_with_positions(spark, path)
    match_col = when(predicate, struct("position", "raw_line")).alias("picked")
    ranges = materialize(_position_ranges(lines, match_col))
    splits = _compute_split_offsets(
        ranges.groupBy(*_SPLIT_KEYS).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    matched_lines = ranges.dropna(subset=["picked"]).select(*_SPLIT_KEYS, "picked.*")
    return _assign_line_numbers(lines, splits), _assign_line_numbers(
        matched_lines, splits
    )


def delivered_file_name(file_path: ColumnOrName) -> Column:
    """Extract the delivered file's name from a `file_path` URI."""
    file_path = as_column(file_path)
    path_suffix = substring_index(file_path, "/file_name=", -1)
    is_chunk = (path_suffix != file_path) & path_suffix.contains("/")
    partition_value = substring_index(path_suffix, "/", 1)
    return (
        when(~is_chunk, _percent_decode(substring_index(file_path, "/", -1))).when(
            partition_value == "__HIVE_DEFAULT_PARTITION__", ""
        )
        # The value is encoded twice: once for the partition directory and once for the URI.
        .otherwise(_percent_decode(_percent_decode(partition_value)))
    )


def resolve_delivered_files(file_paths: DataFrame) -> DataFrame:
    """Resolve `file_path` values to one `file_name` and `path` row per delivered file.

    Raises `AmbiguousFileError` if a name has more than one path.
    """
    logical_path = regexp_replace("file_path", r"(.*/file_name=[^/]+)/.*", "$1")
    paths_by_name = file_paths.groupBy(
        delivered_file_name("file_path").alias("file_name")
    ).agg(
        _percent_decode(F.min(logical_path)).alias("path"),
        _percent_decode(F.max(logical_path)).alias("other"),
    )
    if conflict := paths_by_name.filter("path <> other").first():
        raise AmbiguousFileError(
            f"{conflict.path} and {conflict.other} have the same name"
        )
    return paths_by_name.drop("other")


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits stable within the context, even if executors are added or removed.

    If unset, `spark.sql.files.minPartitionNum` follows the cluster's current core count.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    cores = str(spark.sparkContext.defaultParallelism)
    return session_settings(spark, {conf_key: spark.conf.get(conf_key, None) or cores})


def _scan(spark: SparkSession, path: Paths) -> DataFrame:
    return spark.read.schema("raw_line string").text(
        as_path_list(path), recursiveFileLookup=True
    )


def _scan_with_positions(spark: SparkSession, path: Paths) -> DataFrame:
    return _scan(spark, path).select(
        *[f"_metadata.{name}" for name in _SPLIT_KEYS],
        monotonically_increasing_id().alias("position"),
        "raw_line",
    )


def _position_ranges(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    return lines.groupBy(*_SPLIT_KEYS, *extra_keys).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )


def _compute_split_offsets(ranges: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEYS)
    splits = ranges.withColumn(
        "file_name", delivered_file_name("file_path")
    ).withColumn(
        "last_line_no", F.sum(col("last") - col("first") + 1).over(file_window)
    )
    splits = materialize(splits)
    resolve_delivered_files(splits)
    return broadcast_if_small(splits)


def _assign_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    line_no = when(
        col("position").between(col("first"), col("last")),
        col("last_line_no") - (col("last") - col("position")),
    ).otherwise(
        raise_error(concat(lit("input changed while being read: "), "file_path"))
    )
    return lines.join(splits, list(_SPLIT_KEYS), "left").select(
        "file_name", line_no.alias("line_no"), "raw_line"
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
