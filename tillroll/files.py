"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

Paths = str | Sequence[str]

# Matches data files, partition folders, metadata files and staging folders.
_JOB_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_children(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count a folder's direct children that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_pattern(folder)}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than job output.

    Reruns overwrite their output, so this prevents data loss from a mistyped output path.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        if len(fs.listStatus(hadoop_path)) > count_children(
            spark, path, _JOB_OUTPUT_GLOB
        ):
            raise FileExistsError(
                f"{path} holds something other than the output of a job"
            )


def require_inputs_outside_output(
    spark: SparkSession, inputs: Paths, output: str
) -> None:
    """Raise `FileExistsError` if overwriting `output` would delete any of the job's `inputs`."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for path in as_path_list(inputs):
        if qualify_path(path).startswith(qualify_path(output)):
            raise FileExistsError(f"the output {output} holds the input {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    folder, _, _ = path.rpartition("/")
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


class TemporaryFolder:
    """A uniquely named temporary folder under `parent`.

    It is deleted on exiting a `with` block, on calling `remove`, or else at application shutdown.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def partition_folder(column: str, value: str) -> str:
    """Return the Hive-style partition folder name for a non-empty value."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", _percent_encode, value)
    return f"{column}={escaped}"


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match.group()):02X}"
