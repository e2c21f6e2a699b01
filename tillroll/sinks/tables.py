"""Full and partition-level overwrites of output directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll import files
from tillroll.session import run_concurrently


def replace_output(
    df: DataFrame, path: str, file_format: str, *partition_by: str
) -> None:
    """Overwrite a previous run's output with `df`. Fail if `path` contains unrelated files."""
    files.require_replaceable(df.sparkSession, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .save(path, format=file_format)
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    targets: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in `df` and truncate any others listed in `targets`.

    A truncated partition contains one empty file. Text output always gets this placeholder, so
    every requested directory exists; new tables in other formats skip it.
    """
    spark = df.sparkSession

    def write_partitions(output_df: DataFrame, **options: str) -> None:
        writer = output_df.write.mode("overwrite").partitionBy(*partition_by)
        writer.save(path, partitionOverwriteMode="dynamic", **options)

    jobs = [lambda: write_partitions(df, format=file_format)]
    if targets is not None and (file_format == "text" or files.exists(spark, path)):
        # For a row with a single null column, the CSV writer creates a file but writes no line.
        empty_partitions = targets.select(*partition_by).subtract(
            df.select(*partition_by)
        )
        repartitioned_df = empty_partitions.repartition(
            spark.sparkContext.defaultParallelism, *partition_by
        )
        placeholder_df = repartitioned_df.withColumn(
            "nothing", lit(None).cast("string")
        )
        jobs.append(
            lambda: write_partitions(placeholder_df, format="csv", extension="txt")
        )
    run_concurrently(spark, *jobs)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    replace_output(df, path, "parquet", *partition_by)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.parquet(files.literal_pattern(path)).select(df.columns)
