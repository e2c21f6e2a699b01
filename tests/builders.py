"""Builders for synthetic receipts. Tests override the relevant fields of one valid record."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll import FIELDS, files
from tillroll.sources.literals import literal_table

PUDDING = "チルドプリン"
JELLY = "常温ゼリー"
RICE_BALL = "おにぎり"

_VALID_LINE = "駅前,1001,2024,04,01,1,0,08,15,00,1,2,プリンA,4900000000011,100,1,100,M1,101,チルドプリン"


def record(**overrides: str | None) -> dict[str, str | None]:
    assert overrides.keys() <= set(FIELDS)
    return dict(zip(FIELDS, _VALID_LINE.split(","))) | overrides


def line(**overrides: str) -> str:
    return ",".join(record(**overrides).values())


def time_fields(timestamp: str | datetime) -> dict[str, str]:
    """Split a timestamp such as `2024-04-01 08:15` into the six `sale_*` time fields."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    units = ("year", "month", "day", "hour", "minute", "second")
    return {f"sale_{unit}": f"{getattr(timestamp, unit):02}" for unit in units}


def make_records_df(
    spark: SparkSession, records: Iterable[Mapping[str, str | None]]
) -> DataFrame:
    return literal_table(
        spark, FIELDS, [[row[name] for name in FIELDS] for row in records]
    )


def make_baskets_df(spark: SparkSession, baskets: Iterable[Iterable[str]]) -> DataFrame:
    return make_records_df(
        spark,
        [
            record(receipt_id=f"r{basket_id}", item_name=name)
            for basket_id, basket in enumerate(baskets)
            for name in basket
        ],
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return literal_table(spark, ["raw_line"], [[text] for text in lines])


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), "utf-8")
    return str(path)


def read_lines_by_file(folder: Path) -> dict[str, list[str]]:
    """Return the lines of each part file in `folder`, keyed by file name."""
    paths = sorted(folder.glob("part-*"))
    return {path.name: path.read_text("utf-8").split("\n")[:-1] for path in paths}


def read_output_lines(folder: Path) -> list[str]:
    assert folder.is_dir()
    return [text for lines in read_lines_by_file(folder).values() for text in lines]


@contextmanager
def stop_at_commit(
    folder: str, after: bool = False, surfacing_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Simulate a crash just before, or `after`, the enclosed job's first commit under `folder`."""
    original_publish = files.publish_text

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        should_crash = path.startswith(f"{folder}/")
        if after or not should_crash:
            original_publish(spark, path, text)
        if should_crash:
            raise InterruptedError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        surfacing_as, match="planned crash"
    ):
        patch.setattr(files, "publish_text", publish_or_crash)
        yield
