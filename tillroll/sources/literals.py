"""Build DataFrames from job parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Create a DataFrame of string columns from a small list of rows.

    Using Arrow gives Spark size statistics and avoids Python workers when the data is read.
    """
    arrays = {
        name: pa.array([row[index] for row in rows], pa.string())
        for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets Catalyst eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
