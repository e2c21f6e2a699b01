"""A merge-on-read record table for corrected, voided and new receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from tillroll.functions import is_complete
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.resends import (
    is_usable_resend,
    get_latest_resends,
    explode_resent_lines,
    parse_resent_records,
)
from tillroll.scratch import cached
from tillroll.sinks.tables import write_table
from tillroll.sinks.versioned import KeyedTable, SnapshotTable
from tillroll.sources.tables import RECORD_SCHEMA, TABLE_SCHEMAS


class RecordTable:
    """A table of the 20 string columns plus `resend_id`, which is null for uncorrected rows.

    Resends are few but touch every month of sales, so a merge does not rewrite the base records.
    It atomically commits the latest resends, and `read` applies them at query time. `compact`
    rewrites the base records to include them. If interrupted, rerun the same merge or compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._records = SnapshotTable(
            spark, f"{path}/records", f"{RECORD_SCHEMA}, resend_id bigint"
        )
        self._applied = KeyedTable(
            spark,
            f"{path}/applied",
            f"{TABLE_SCHEMAS['receipt_resends']}, merge_no int",
            ["receipt_id"],
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._records.last_version() >= 0

    def create(self, records: DataFrame) -> None:
        """Create the table with `records` as its initial snapshot."""
        if self.exists():
            raise FileExistsError(f"{self._path} already holds a record table")
        base_records = records.withColumn("resend_id", lit(None).cast("bigint"))
        self._records.replace(base_records, {"last_merge": -1})

    def merge(self, resends: DataFrame, aside: str) -> None:
        """Upsert each resent receipt with its complete lines, unless a newer version is stored.

        Unusable resends are written to `<aside>/ignored` and incomplete lines to `<aside>/skipped`.
        """
        if not self.exists():
            raise FileNotFoundError(f"there is no record table at {self._path}")
        write_table(resends.filter(~is_usable_resend()).distinct(), f"{aside}/ignored")
        with cached(get_latest_resends(resends)) as latest:
            write_table(
                explode_resent_lines(latest).filter(~is_complete("raw_line")),
                f"{aside}/skipped",
            )
            merge_no = self._applied.last_version() + 1
            updates = self._not_yet_applied(latest).withColumn(
                "merge_no", lit(merge_no)
            )
            self._applied.upsert(updates, merge_no)

    def read(self) -> DataFrame:
        """Return the latest version of every receipt."""
        records, metadata = self._records.read()
        uncompacted = self._applied.read().filter(
            col("merge_no") > metadata["last_merge"]
        )
        replaced_ids = broadcast_if_small(uncompacted.select("receipt_id"))
        unchanged = records.join(replaced_ids, "receipt_id", "left_anti")
        return unchanged.select(records.columns).unionByName(
            parse_resent_records(uncompacted)
        )

    def compact(self) -> None:
        """Rewrite the base records with all merges applied, so later reads skip that work."""
        self._records.replace(self.read(), {"last_merge": self._applied.last_version()})

    def _not_yet_applied(self, latest: DataFrame) -> DataFrame:
        version = struct("sent_at", "resend_id")
        applied = self._applied.lookup(latest).select(
            "receipt_id", version.alias("applied")
        )
        is_newer = isnull("applied") | (version > col("applied"))
        return (
            latest.join(applied, "receipt_id", "left").filter(is_newer).drop("applied")
        )
