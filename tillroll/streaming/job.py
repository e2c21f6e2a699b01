"""Base class for streaming jobs: file source, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.functions import seconds_since_epoch
from tillroll.functions.columns import ColumnOrName
from tillroll.session import session_settings
from tillroll.sinks.versioned import AppendTable
from tillroll.sources.tables import TABLE_SCHEMAS
from tillroll.streaming.messages import deduplicate_messages
from tillroll.streaming.progress import batch_file_patterns, late_event_watermark

# State holds one entry per message, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that reads an inbox directory and writes tables and checkpoints to `path`.

    Writes are versioned by batch ID. When Spark retries a batch after a failure, the tables
    recognise the ID, which gives exactly-once semantics.

    Deduplication state never expires by default. If the feed has a known maximum delay, set
    `forget_after` to it before the job's first start; see `deduplicate_messages`. A message that
    arrives after that delay may already have been counted, so it is routed to the `forgotten`
    table instead.
    """

    source = "receipt_feed"
    message_key = "message_id"
    output_mode = "append"
    forget_after: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.forgotten = AppendTable(
            spark, f"{path}/forgotten", TABLE_SCHEMAS[self.source]
        )
        self._progress = f"{path}/progress"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def open(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Read the inbox as a Parquet stream with the declared schema of `source`."""
        return reader.schema(TABLE_SCHEMAS[self.source]).parquet(inbox)

    def once_each(self, messages: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Deduplicate messages, selecting the message key, `sent_at` and the given columns.

        Filter before this step so that only relevant messages are held in state.
        """
        projected = messages.select(self.message_key, "sent_at", *columns)
        return deduplicate_messages(projected, self.message_key, self.forget_after)

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint with trigger interval `every`, such as "1 minute".

        Without an interval, the job processes the available files and stops. Spark fixes
        `state_partitions` on the first start; it defaults to the session's shuffle partitions.
        """
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default, Spark skips files more than a week older than the newest one it has seen.
        stream_df = self.open(reader.option("maxFileAge", "36500d"), inbox)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A streaming query keeps a copy of the session config it was started with.
        with session_settings(self.spark, settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self._progress)
                .foreachBatch(self._store_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, inbox: str, **options: int | None) -> None:
        """Process all files currently in the inbox, then stop."""
        self.start(inbox, **options).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.forget_after:
            paths = batch_file_patterns(self.spark, self._progress, batch_id)
            messages = self.spark.read.schema(self.forgotten.schema).parquet(*paths)
            watermark = late_event_watermark(self.spark, self._progress, batch_id)
            late_messages = messages.filter(seconds_since_epoch("sent_at") <= watermark)
            self.forgotten.append(late_messages, batch_id)
        self.store(batch_df, batch_id)
