"""Write binary files to shared storage and read them by byte range from within Spark tasks."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillroll import files
from tillroll.session import ship_library

FILE_BYTES = 512 * 1024 * 1024
MAX_GAP_BYTES = 256 * 1024
MAX_READ_BYTES = 8 * 1024 * 1024

# Limits memory use, since a file's index entries are buffered until the file is complete.
_ENTRIES_PER_FILE = 100_000


def task_location(spark: SparkSession, directory: str) -> str:
    """Resolve any Spark path to a directory into a URI that tasks can open."""
    ship_library(spark)
    return re.sub(r"^s3a:", "s3:", files.full_uri(spark, directory))


def new_folder(spark: SparkSession, directory: str) -> str:
    """Create `directory`, which must be empty if it exists, and return its `task_location`."""
    if files.list_child_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    files.make_folder(spark, directory)
    return task_location(spark, directory)


def write_chunks(
    location: str,
    name_template: str,
    chunks: Iterable[tuple[dict, bytes]],
    header: bytes = b"",
    file_bytes: int = FILE_BYTES,
) -> Iterator[list[dict]]:
    """Write a task's chunks to files of about `file_bytes`, and yield each file's index entries.

    Each chunk's entry is extended with `file`, `offset` and `length`. Files are written to a
    temporary path and renamed once complete. The generated name, which fills `{}` in
    `name_template`, ends in a content hash, so a retried task can only overwrite identical files.
    """
    file_system, directory = fs.FileSystem.from_uri(location)
    partition_id = TaskContext.get().partitionId()
    chunks = iter(chunks)
    for file_index, first_chunk in zip(count(), chunks):
        temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
        entries, digest, size = [], hashlib.sha1(header), len(header)
        with file_system.open_output_stream(temp_path, None, MAX_READ_BYTES) as stream:
            stream.write(header)
            for entry, data in chain([first_chunk], islice(chunks, _ENTRIES_PER_FILE)):
                entries.append(entry | {"offset": size, "length": len(data)})
                stream.write(data)
                digest.update(data)
                size += len(data)
                if size >= file_bytes:
                    break
        file_name = name_template.format(
            f"{partition_id:06d}-{file_index:04d}-{digest.hexdigest()[:12]}"
        )
        file_system.move(temp_path, f"{directory}/{file_name}")
        yield [entry | {"file": file_name} for entry in entries]


def read_chunks(
    location: str,
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[dict, bytes]]:
    """Yield each index entry with its bytes. Pre-sort by file and offset to minimize reads."""
    file_system, directory = fs.FileSystem.from_uri(location)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{directory}/{file_name}") as source:
            for start, end, group in coalesce_ranges(file_entries, max_gap, max_read):
                data = source.read_at(end - start, start)
                if len(data) < end - start:
                    raise EOFError(f"{file_name} is shorter than its index says")
                for entry in group:
                    offset = entry["offset"] - start
                    yield entry, data[offset : offset + entry["length"]]


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce one file's entries into range reads, yielding (start, end, entries) for each.

    A read spans gaps of up to `max_gap`, and exceeds `max_read` only for a single oversized entry.
    """
    start, end, group = 0, 0, []
    for entry in entries:
        entry_start = entry["offset"]
        entry_end = entry["offset"] + entry["length"]
        if (
            group
            and start <= entry_start <= end + max_gap
            and entry_end - start <= max_read
        ):
            end = max(end, entry_end)
            group.append(entry)
            continue
        if group:
            yield start, end, group
        start = entry_start
        end = entry_end
        group = [entry]
    if group:
        yield start, end, group
