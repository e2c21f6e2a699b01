"""Indexed WARC archives: filter the index table, then read only the matching byte ranges."""

import base64
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import storage
from tillroll.llm.batches import SLICE_BYTES, slice_by_size
from tillroll.llm.columns import text_or_empty
from tillroll.llm.warc_records import format_record, parse_record, record_id
from tillroll.scratch import materialize
from tillroll.session import shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "sha1": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_PAGE_COLUMNS = ["page_id", "url", "payload_bytes", "sha1"]
_REVISITS_PER_ROW = 10_000


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = storage.FILE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    the response record, and its duplicates become revisit records with no payload. The index is
    written last, and only the records it lists are part of the archive.

    Null html is treated as an empty payload. Null ids sort last, and ties are broken by URL; among
    identical rows, one becomes the response. A missing URL is archived as `about:blank`, while the
    index preserves the input URL. Other columns are ignored. Empty input produces an empty index.

    To avoid skew when most pages share a payload, each task shuffles only one copy of it, and
    revisits are partitioned by page.
    """
    location = storage.new_folder(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        "url",
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    should_dedupe = col("payload_bytes") >= min_revisit_bytes
    originals = (
        hashed.where(should_dedupe)
        .groupBy("sha1", "payload_bytes")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "url", "payload")).alias("first")
        )
        .select("first.page_id", "first.url", "payload_bytes", "sha1", "first.payload")
    )
    if min_revisit_bytes > 0:
        originals = originals.unionByName(hashed.where(~should_dedupe))
    responses = materialize(_write(originals, "response", location, date, file_bytes))
    duplicates = _find_revisits(
        hashed.where(should_dedupe), responses.where(should_dedupe)
    )
    revisits = _write(duplicates, "revisit", location, date, file_bytes)
    responses.unionByName(revisits).write.parquet(f"{path}/index")
    return read_warc_index(pages.sparkSession, path)


def read_warc_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index: each record's page, URL, type, digest, file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_warc(
    index_df: DataFrame,
    path: str,
    max_gap: int = storage.MAX_GAP_BYTES,
    max_read: int = storage.MAX_READ_BYTES,
) -> DataFrame:
    """Read the records for the given index rows and validate their payload digests.

    Returns `page_id`, `target_uri`, `record_type`, `payload_bytes`, `payload_digest`, `refers_to`
    and `payload`, all parsed from the records. A revisit has the size and digest of the full
    payload, the response's page id in `refers_to`, and a null `payload`. Duplicate index rows
    produce duplicate output rows.

    Each task reads its byte ranges in file and offset order, merging records within `max_gap`
    bytes of each other into a single read of up to `max_read` bytes.
    """
    spark = index_df.sparkSession
    location = storage.task_location(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(batch["length"].to_numpy(), max_read):
                chunks = storage.read_chunks(
                    location, batch[part].to_pylist(), max_gap, max_read
                )
                records = [parse_record(data) for _, data in chunks]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        index_df.select("file", "offset", "length")
        # Index rows are far smaller than their records, so partitions must not be coalesced by size.
        .repartition(shuffle_partitions(spark), "file", floor(col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_revisits(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the duplicate pages, each with the response it refers to in `original`."""
    original = struct("page_id", "url", "record_id").alias("original")
    is_original = struct("page_id", "url") == struct("original.page_id", "original.url")
    num_copies = col("copies")
    chunk_start = col("first")
    chunk_end = least(num_copies, chunk_start + _REVISITS_PER_ROW - 1)
    return (
        pages.groupBy(*_PAGE_COLUMNS)
        .count()
        .join(responses.select("sha1", original), "sha1")
        .withColumn("copies", col("count") - is_original.cast("int"))
        .where(num_copies > 0)
        .withColumn(
            "first", explode(sequence(lit(1), num_copies, lit(_REVISITS_PER_ROW)))
        )
        .repartition(shuffle_partitions(pages.sparkSession), *_PAGE_COLUMNS, "first")
        .withColumn("copy", explode(sequence(chunk_start, chunk_end)))
        .select(*_PAGE_COLUMNS, "original")
    )


def _write(
    pages: DataFrame, kind: str, location: str, date: str, file_bytes: int
) -> DataFrame:
    """Return index entries for `pages`, writing the records as a side effect of evaluation."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        rows = (
            page
            for batch in batches
            for part in slice_by_size(batch["payload_bytes"].to_numpy(), SLICE_BYTES)
            for page in batch[part].to_pylist()
        )
        for row_index, page in enumerate(rows):
            page |= {
                "record_type": kind,
                "record_id": record_id(
                    location, kind, TaskContext.get().partitionId(), row_index
                ),
                "payload_digest": base64.b32encode(
                    bytes.fromhex(page["sha1"])
                ).decode(),
            }
            yield {name: page.get(name) for name in _INDEX_SCHEMA.names}, format_record(
                page, date
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = kind + "-{}.warc.gz"
        for entries in storage.write_chunks(
            location, pattern, serialize(batches), b"", file_bytes
        ):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    return pages.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
