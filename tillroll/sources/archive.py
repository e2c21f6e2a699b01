"""Restore the `receipt_text` archive to text files for the file-based jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, expr, lpad, row_number, when

from tillroll.scratch import temporary_scratch_folder
from tillroll.session import session_settings

CHUNK_BYTES = 32 * 1024 * 1024

# A task only falls back to sorting by file name if it writes more files than this.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
_BYTE_ORDER_MARK = "\ufeff"


def unpack_lines(archive: DataFrame, folder: str) -> None:
    """Write the archived lines as text to a new directory, partitioned by `file_name`.

    Avoids a shuffle, so it is only suitable for jobs that do not depend on line order.
    """
    with session_settings(archive.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        archive.select("file_name", "raw_line").write.partitionBy("file_name").text(
            folder
        )


def unpack_files(
    archive: DataFrame, folder: str, piece_bytes: int = CHUNK_BYTES
) -> None:
    """Restore the archived files to a new directory, preserving file names and line order.

    Each file is written in chunks of up to roughly `piece_bytes`, each by a single task.
    """
    chunk_id = lpad(expr(f"byte_offset div {piece_bytes}").cast("string"), 19, "0")
    window = Window.partitionBy("file_name", "piece").orderBy("byte_offset")
    # Readers strip one leading BOM per file, so add another if a chunk's data starts with one.
    needs_bom = (row_number().over(window) == 1) & col("raw_line").startswith(
        _BYTE_ORDER_MARK
    )
    text = concat(when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "raw_line")
    (
        archive.withColumn("piece", chunk_id)
        .withColumn("text", text)
        .sortWithinPartitions("file_name", "piece", "byte_offset")
        .select("file_name", "piece", "text")
        .write.partitionBy("file_name", "piece")
        .text(folder)
    )


@contextmanager
def unpacked(
    archive: DataFrame, unpack: Callable[[DataFrame, str], None] = unpack_files
) -> Iterator[str]:
    """Unpack the archive to a temporary directory, yield its path and delete it on exit."""
    with temporary_scratch_folder(archive.sparkSession) as temp_dir:
        unpack(archive, f"{temp_dir}/text")
        yield f"{temp_dir}/text"
