"""Read the current micro-batch's input files and watermark from a file stream's checkpoint.

Spark has no side output for rows dropped by a watermark, but it logs each batch's files and
watermark before running it, so the dropped rows can be derived from those.
"""

import json
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tillroll import files


def batch_file_patterns(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """Return glob patterns matching exactly the files a batch reads from the first source."""
    start_offset, end_offset = (
        _read_offsets(spark, checkpoint_dir, n)["logOffset"]
        for n in (batch_id - 1, batch_id)
    )
    paths = []
    for offset in range(start_offset + 1, end_offset + 1):
        log_path = f"{checkpoint_dir}/sources/0/{offset}"
        entries = _read_log_entries(
            spark, log_path if files.exists(spark, log_path) else f"{log_path}.compact"
        )
        paths += [
            unquote(entry["path"]) for entry in entries if entry["batchId"] == offset
        ]
    return [files.literal_pattern(path) for path in paths]


def late_event_watermark(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> float:
    """Return the inclusive late-event cutoff in epoch seconds: the previous batch's watermark."""
    return _read_offsets(spark, checkpoint_dir, batch_id - 1)["batchWatermarkMs"] / 1000


def _read_offsets(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> dict:
    if batch_id < 0:
        return {"batchWatermarkMs": 0, "logOffset": -1}
    metadata, source_offset, *_ = _read_log_entries(
        spark, f"{checkpoint_dir}/offsets/{batch_id}"
    )
    return metadata | source_offset


def _read_log_entries(spark: SparkSession, log_path: str) -> list[dict]:
    version, *lines = files.read_text(spark, log_path).split("\n")
    if version != "v1":
        raise ValueError(f"{log_path} has the unknown format {version}")
    return [json.loads(line) for line in lines if line]
