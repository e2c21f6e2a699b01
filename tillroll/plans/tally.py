"""Aggregate report totals and rejected lines in a single pass over the input."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillroll import files
from tillroll.functions import filled
from tillroll.operators.reports import TOTALS, sales_totals
from tillroll.scratch import borrowed_table
from tillroll.sinks.tables import replace_partitions
from tillroll.sources.lines import delivered_file_name
from tillroll.sources.literals import literal_table

# The leading underscore makes report readers skip this directory.
REJECTED_FOLDER = "_rejected"

logger = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Raised when input lines fail validation in strict mode."""


@dataclass(frozen=True)
class AggregationResult:
    """Totals of valid lines, plus rejected lines with their reason and count (`copies`).

    Rejected lines also include `slice_columns`, which are null if the line is too malformed to
    determine them.
    """

    totals: DataFrame
    rejected: DataFrame
    slice_columns: Sequence[str]

    def fail_on_rejects(self) -> None:
        """Raise `RejectedLinesError` if any line was rejected."""
        count, example = self.rejected.agg(F.sum("copies"), F.min(struct("*"))).first()
        if count:
            raise RejectedLinesError(
                f"{count} lines were rejected, for example {example.asDict()}"
            )

    def set_rejects_aside(self, output: str, slices: DataFrame) -> None:
        """Quarantine rejected lines, overwriting the given slices and the null partition."""
        path = f"{output}/{REJECTED_FOLDER}"
        columns = self.slice_columns
        null_slice_df = literal_table(
            slices.sparkSession, columns, [[None] * len(columns)]
        )
        replace_partitions(
            self.rejected, path, "parquet", columns, slices.unionByName(null_slice_df)
        )
        if logger.isEnabledFor(logging.INFO):
            counts_by_reason = dict(
                self.rejected.groupBy("reject_reason").sum("copies").collect()
            )
            logger.info("lines set aside in %s: %s", path, counts_by_reason or "none")


@contextmanager
def tally(
    screened: DataFrame,
    keys: Sequence[str],
    slice_columns: Sequence[str],
    evidence: Sequence[str],
) -> Iterator[AggregationResult]:
    """Aggregate validated records by `keys`, which must include `slice_columns`.

    Rejected lines go through the same aggregation in separate groups, keyed by the `evidence`
    columns. The result is materialized for the `with` block, so the input is scanned only once.
    """
    is_rejected = col("reject_reason").isNotNull()
    reject_detail_cols = [when(is_rejected, col(name)).alias(name) for name in evidence]
    aggregated_df = screened.groupBy(*keys, "reject_reason", *reject_detail_cols).agg(
        *sales_totals(), F.count("*").alias("copies")
    )
    source_cols = (
        [delivered_file_name("file_path").alias("file_name")]
        if "file_path" in evidence
        else []
    )
    partition_cols = [
        when(filled("category"), col(name)).alias(name) for name in slice_columns
    ]
    with borrowed_table(aggregated_df) as df:
        yield AggregationResult(
            df.filter(~is_rejected).select(*keys, *TOTALS),
            df.filter(is_rejected).select(
                *source_cols, *evidence, "reject_reason", "copies", *partition_cols
            ),
            slice_columns,
        )


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read a stored report's quarantined lines, including their source file names."""
    schema = "file_name string, raw_line string, reject_reason string, copies bigint"
    path = files.literal_pattern(f"{output}/{REJECTED_FOLDER}")
    return spark.read.schema(f"{schema}, category string").parquet(path)
