"""Exactly-once ingestion of delivered files, even if they are submitted repeatedly."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.files import Paths
from tillroll.sinks.versioned import AppendTable, CommitLog
from tillroll.sources.lines import resolve_delivered_files
from tillroll.sources.literals import literal_table

MAX_FILES_PER_DELIVERY = 20_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A batch of new files. A retry gets the same batch ID (`number`) and the same files."""

    number: int
    paths: list[str]


class FileLedger:
    """A persistent log of the files a job has ingested, keyed by file name.

    Each batch is recorded in a write-ahead log before processing and committed afterwards. A job
    that stores its results under the batch ID can therefore stop at any point without
    losing or duplicating a file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._claims = AppendTable(
            spark, f"{path}/claimed", "file_name string, path string"
        )
        self._done = CommitLog(spark, f"{path}/done")

    def last_done(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._done.last_version()

    def deliveries(
        self, input_paths: Paths, max_files: int = MAX_FILES_PER_DELIVERY
    ) -> Iterator[Delivery]:
        """Yield any uncommitted batch, then all new files in batches of up to `max_files`.

        A batch is committed once the caller's loop body finishes processing it.
        Input with duplicate file names is rejected before any new files are claimed.
        """
        batch_id = self.last_done() + 1
        if self._claims.last_version() == batch_id:
            pending_files = self._claims.read_version(batch_id).select("path").collect()
            yield from self._deliver(batch_id, [row.path for row in pending_files])
            batch_id += 1
        while (
            new_files := self._new_files(input_paths)
            .orderBy("file_name")
            .take(max_files)
        ):
            claims_df = literal_table(
                self._spark, self._claims.columns, new_files
            ).coalesce(1)
            self._claims.append(claims_df, batch_id)
            yield from self._deliver(batch_id, [row.path for row in new_files])
            batch_id += 1
            if len(new_files) < max_files:
                break

    def _deliver(self, batch_id: int, paths: list[str]) -> Iterator[Delivery]:
        yield Delivery(batch_id, [files.literal_pattern(path) for path in paths])
        self._done.commit(batch_id, {"files": len(paths)})
        logger.info("finished delivery %d with %d files", batch_id, len(paths))

    def _new_files(self, input_paths: Paths) -> DataFrame:
        """List the input files that are not yet in the ledger, without opening them."""
        paths = files.as_path_list(input_paths)
        listing = self._spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        input_files = resolve_delivered_files(listing.select("_metadata.file_path"))
        return input_files.join(self._claims.read(), "file_name", "left_anti")
