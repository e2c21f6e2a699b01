"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.session import session_settings

# Without this, a small cached result keeps all its shuffle partitions and writes a file for each.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may go without one, since there every task sees the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    return temporary_scratch_folder(spark).path


def temporary_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create an empty directory on shared storage, scoped to a `with` block."""
    return files.TemporaryFolder(spark, shared_folder(spark), "tillroll")


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates lineage like `checkpoint()`, but also gives Spark accurate size statistics for
    join planning and allows column pruning. In a loop, pass the previous iteration's table as
    `replacing` to release it once the new one is written.
    """
    spark = rows.sparkSession
    scratch_dir = temporary_scratch_folder(spark)
    rows.write.parquet(f"{scratch_dir.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir.path}/rows")
    _TABLE_FOLDERS[materialized_df] = scratch_dir
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _TABLE_FOLDERS:
            _TABLE_FOLDERS.pop(df).remove()


@contextmanager
def borrowed_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block and release the storage on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for reuse within a `with` block."""
    if rows.is_cached:
        yield rows
        return
    with session_settings(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
