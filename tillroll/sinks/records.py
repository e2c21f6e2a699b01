"""Read and write cleaned records as numbered text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    substr,
    substring_index,
)

from tillroll.sinks.slices import read_slices
from tillroll.sinks.tables import replace_output


def write_records(cleaned_df: DataFrame, path: str) -> None:
    """Overwrite `path` with tab-separated `line_no` and `clean_line`, partitioned by `file_name`.

    Reports can read this output directly because the line number lands in a field they ignore.
    """
    sorted_df = cleaned_df.sortWithinPartitions("file_name", "line_no")
    lines = sorted_df.select(
        "file_name", concat_ws("\t", "line_no", "clean_line").alias("line")
    )
    replace_output(lines, path, "text", "file_name")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_records` as `file_name`, `line_no` and `clean_line`."""
    line_no = substring_index("line", "\t", 1)
    line_bytes = substr(col("line").cast("binary"), octet_length(line_no) + 2)
    return read_slices(spark, path, ["file_name"]).select(
        coalesce("file_name", lit("")).alias("file_name"),
        line_no.cast("bigint").alias("line_no"),
        line_bytes.cast("string").alias("clean_line"),
    )
