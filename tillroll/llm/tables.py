"""Read corpus tables from a data directory and draw size-limited samples of labelled rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillroll.scratch import borrowed_table, materialize

_QUANTILE_ERROR = 1e-4


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `benchmark`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Folds are deterministic and exclude null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def take_smallest_rows(
    df: DataFrame, limit: int, sort_key: Column, *tiebreakers: Column | str
) -> DataFrame:
    """Materialize the `limit` rows with the smallest `sort_key`.

    A plain limit would send that many rows from every partition to a single task, so rows are first
    filtered by an approximate quantile that is guaranteed to include the requested rows.
    """
    with borrowed_table(df.withColumn("_measure", sort_key.cast("double"))) as keyed_df:
        if (total := keyed_df.count()) > limit:
            quantile = min((limit + 1) / total + 2 * _QUANTILE_ERROR, 1.0)
            [cutoff] = keyed_df.approxQuantile("_measure", [quantile], _QUANTILE_ERROR)
            keyed_df = (
                keyed_df.filter(col("_measure") <= cutoff)
                .orderBy("_measure", *tiebreakers)
                .limit(limit)
            )
        return materialize(keyed_df.drop("_measure"))


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by hash, returning `doc_id`, `text` and `label`.

    Only labels 0 and 1 are used, and documents with both are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest text. Null ids and null texts are excluded.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    sample_df = take_smallest_rows(
        valid_labels_df, max_rows, xxhash64("doc_id"), "doc_id"
    )
    return (
        docs_df.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
