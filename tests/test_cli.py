"""End-to-end tests for every CLI command, using synthetic receipts."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward import write_parquet
from tests.builders import (
    JELLY,
    PUDDING,
    RICE_BALL,
    time_fields,
    line,
    read_output_lines,
    write_file,
)
from tillroll.catalog import QUERIES
from tillroll.cli import STREAM_JOBS, build_parser, main
from tillroll.plans.loading import TypedReceipts
from tillroll.plans.resends import RecordTable

LINES = [
    line(item_name="a\u3000b"),
    line(item_name="a b", buyer_sex="2"),
    line(
        receipt_id="1002",
        item_name="rice",
        category=RICE_BALL,
        **time_fields("2024-05-01"),
    ),
    line(receipt_id="1003", jan_code="J", category=""),
]
PUDDING_REPORT = ["a b\t1\t100", "a\u3000b\t1\t100"]
PUDDING_PARTITION = f"report_name=item/buyer_flag=all/category={PUDDING}"


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def sales(tmp_path):
    write_file(tmp_path / "in" / "a.csv", LINES)
    return tmp_path / "in"


@pytest.fixture
def records(run, sales, tmp_path):
    assert run("parse", sales, tmp_path / "records") == 0
    return tmp_path / "records"


@pytest.fixture
def table(tmp_path):
    def write_table(name, *rows):
        write_parquet(tmp_path / name, name, list(rows))
        return tmp_path / name

    return write_table


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_every_query_is_documented():
    docs = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


def test_report_filters_by_category_and_sex_and_logs_rejects(run, sales, out, caplog):
    assert (
        run("report", "sex", sales, out, "--categories", RICE_BALL, "--sexes", "1") == 0
    )
    [partition_dir] = out.glob("buyer_sex=*/category=*")
    assert read_output_lines(partition_dir) == ["rice\t1\t100"]
    assert "{'incomplete': 1}" in caplog.text


def test_strict_mode_fails_with_short_error_message(run, sales, out, capsys):
    assert run("report", "item", sales, out, "--strict") == 1
    assert "1 lines were rejected" in capsys.readouterr().err
    assert not out.exists()


@pytest.mark.parametrize("options", [(), ("--run-id", "night")])
def test_suite(run, sales, out, options):
    run("suite", sales, out, "--categories", PUDDING, *options)
    assert read_output_lines(out / PUDDING_PARTITION) == PUDDING_REPORT


def test_clean_and_clean_report(run, sales, tmp_path, out):
    run("clean", sales, tmp_path / "cleaned")
    assert len(read_output_lines(tmp_path / "cleaned" / "file_name=a.csv")) == 3
    run("clean-report", "item", sales, tmp_path / "cleaned", out)
    assert read_output_lines(out / f"category={PUDDING}") == ["a b\t2\t200"]


def test_requests(run, sales, table, out):
    run("requests", sales, table("report_requests", (7, "item", PUDDING, None)), out)
    assert read_output_lines(out / "request_id=7") == PUDDING_REPORT


def test_repair(spark, run, sales, table, out):
    run(
        "repair", sales, table("product_catalog", ("J", "x", "M", "1", JELLY, 100)), out
    )
    assert spark.read.parquet(str(out / "repaired")).first().category == JELLY


@pytest.mark.parametrize(
    ("check", "findings"),
    [
        ("quality", 2),
        ("overlaps", 1),
        ("late", 0),
        ("strict", 63),
        ("unflagged", 0),
        ("redelivered", 2),
    ],
)
def test_check(spark, run, sales, out, check, findings):
    write_file(sales / "again.csv", LINES)
    run("check", check, sales, out)
    assert spark.read.parquet(str(out)).count() == findings


def test_restore(run, table, out):
    run(
        "restore",
        table("receipt_text", ("a.csv", 9, "second"), ("a.csv", 0, "first")),
        out,
    )
    [partition_dir] = out.glob("file_name=a.csv/piece=*")
    assert read_output_lines(partition_dir) == ["first", "second"]


def test_load(spark, run, sales, out):
    run("load", sales, out)
    assert TypedReceipts(spark, str(out)).read().count() == 3


def test_increment(spark, run, sales, out):
    run(
        "increment",
        sales,
        out / "table",
        "--categories",
        RICE_BALL,
        "--export-to",
        out / "plain",
    )
    exported_df = spark.read.parquet(str(out / "plain"))
    assert exported_df.collect() == [(RICE_BALL, "rice", "05", 1, 100, 1)]


def test_export_extract_and_sample_read_parse_output(spark, run, records, out):
    run("export", records, out / "suite", "--categories", PUDDING)
    assert read_output_lines(out / "suite" / PUDDING_PARTITION) == PUDDING_REPORT
    run("extract", records, out / "extract", "--sexes", "2")
    assert spark.read.parquet(str(out / "extract")).first().item_name == "a b"
    run("sample", records, out / "sample", "--rate", 1)
    assert spark.read.parquet(str(out / "sample")).count() == len(LINES)


def test_command_does_not_overwrite_its_input(spark, run, records):
    assert run("sample", records, records) == 1
    assert spark.read.parquet(str(records)).count() == len(LINES)


def test_merge_and_compact(spark, run, records, table, tmp_path, out):
    void_resend_path = table("receipt_resends", (1, datetime(2025, 1, 1), "1001", []))
    assert run("merge", void_resend_path, out, tmp_path / "aside") == 1
    assert (
        run(
            "merge", void_resend_path, out, tmp_path / "aside", "--create-from", records
        )
        == 0
    )
    assert run("compact", out) == 0
    remaining_rows = RecordTable(spark, str(out)).read().collect()
    assert sorted(row.receipt_id for row in remaining_rows) == ["1002", "1003"]


def test_predict_trains_only_on_data_before_cutoff(spark, run, records, out):
    run("predict", "item-category", records, "2024-05-01", out)
    assert ("rice", RICE_BALL, PUDDING) in spark.read.parquet(str(out)).collect()


def test_query(spark, run, awkward_dir, out):
    run("query", "field_profile", awkward_dir, out)
    assert spark.read.parquet(str(out)).count() == 20


def test_stream(run, sales, out):
    publish_dir = out / "live"
    run(
        "stream",
        "suite",
        sales,
        out / "job",
        "--categories",
        PUDDING,
        "--publish-to",
        publish_dir,
    )
    assert read_output_lines(publish_dir / PUDDING_PARTITION) == PUDDING_REPORT


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_job_has_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(["stream", job, "--help"])
    assert "inbox" in capsys.readouterr().out
