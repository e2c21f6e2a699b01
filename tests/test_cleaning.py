"""Tests for line numbering, cleaning and repair. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

import tillroll
from tests.awkward import write_parquet
from tests.builders import PUDDING, line, read_output_lines, write_file
from tests.compare import assert_same_rows
from tillroll.plans import queries
from tillroll.plans.cleaning import run_cleaned_report, run_cleaning, run_repair
from tillroll.plans.reports import read_report
from tillroll.session import session_settings
from tillroll.sinks.records import read_records
from tillroll.sources.archive import unpack_files
from tillroll.sources.lines import read_lines_with_matches
from tillroll.sources.tables import TABLE_SCHEMAS

LINE_PREFIX = "L,1,2015,04,01,3,0,08,15,00,1,2,"
# Each case is (line suffix, total field count, cleaned suffix or None if the line is rejected).
CASES = [
    ("a\u3000 \tb,J,100,1,100,M,101,C", 20, "a b,J,100,1,100,M,101,C"),
    (",J,100,1,100,,,", 17, None),
    ("\u3000a\u3000,J,100,1,100,M\u3000N,101,C", 20, " a ,J,100,1,100,M\u3000N,101,C"),
    (",J,100,1,100,M,101,C", 20, ",J,100,1,100,M,101,C"),
    ("a,J,100,1,100,M,101,", 19, None),
    ('"a,b",J,100,1,100,M,101,C', 21, '"a,b",J,100,1,100,M,101,C'),
    ("a,J,100,1,100,M,101,C,,", 20, "a,J,100,1,100,M,101,C"),
    ("a\xa0b\x0bc,J,100,1,100,M,101,C", 20, "a\xa0b c,J,100,1,100,M,101,C"),
]


def test_cleaning_preserves_line_numbers_and_records_rejected_lines(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", [LINE_PREFIX + text for text, _, _ in CASES] + ["", ",,,"]
    )
    run_cleaning(spark, path, str(tmp_path / "out"))

    numbered = list(enumerate(CASES, start=1))
    expected_lines = [
        f"{number}\t{LINE_PREFIX}{clean}" for number, (_, _, clean) in numbered if clean
    ]
    assert read_output_lines(tmp_path / "out" / "file_name=a.csv") == expected_lines
    expected_rejected = [
        ("a.csv", n, count, LINE_PREFIX + text)
        for n, (text, count, clean) in numbered
        if not clean
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "_rejected")).collect(),
        [*expected_rejected, ("a.csv", 9, 1, ""), ("a.csv", 10, 0, ",,,")],
    )


def test_rerun_overwrites_entire_output(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        run_cleaning(
            spark, write_file(tmp_path / name, [line()]), str(tmp_path / "out")
        )
    assert read_records(spark, str(tmp_path / "out")).collect() == [
        ("b.csv", 1, line())
    ]


@pytest.mark.parametrize(
    "target", ["", "in", "in/../in/", "notes", "notes/a.txt", "home"]
)
def test_rejects_output_path_containing_input_or_unrelated_files(
    spark, tmp_path, target
):
    existing_paths = [
        tmp_path / name for name in ("in/part-0", "notes/a.txt", "home/.profile")
    ]
    for path in existing_paths:
        write_file(path, [line()])
    with pytest.raises(FileExistsError):
        run_cleaning(spark, str(tmp_path / "in"), f"{tmp_path}/{target}")
    assert all(path.read_text("utf-8") == f"{line()}\n" for path in existing_paths)


def test_deduplication_by_line_number_is_opt_in(spark, tmp_path):
    write_file(tmp_path / "a.csv", [line(), "short", line()])
    write_file(tmp_path / "b.csv", [line(), line()])
    cleaned_df = tillroll.clean_records(
        tillroll.read_numbered_lines(spark, str(tmp_path))
    )
    assert cleaned_df.count() == 4
    deduplicated_df = tillroll.keep_first(cleaned_df, ["line_no"], ["file_name"])
    assert_same_rows(
        deduplicated_df.select("line_no", "file_name", "displaced").collect(),
        [(1, "a.csv", 1), (2, "b.csv", 0), (3, "a.csv", 0)],
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_file(tmp_path / name, map(str, range(1, 50_001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32768"}):
        numbered_df = tillroll.read_numbered_lines(spark, str(tmp_path))
        assert numbered_df.rdd.getNumPartitions() > 10
        assert numbered_df.filter("line_no = raw_line").count() == 100_000


def test_matched_lines_are_numbered_without_rereading_files(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", map(str, range(1, 30_001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32768"}):
        numbered_df, matched_df = read_lines_with_matches(
            spark, path, col("raw_line").endswith("00")
        )
        assert numbered_df.filter("line_no = raw_line").count() == 30_000
    write_file(tmp_path / "a.csv", [])
    assert_same_rows(
        matched_df.collect(), [("a.csv", n, str(n)) for n in range(100, 30_001, 100)]
    )


def test_numbering_raises_if_file_splits_change(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", map(str, range(20_000)))
    numbered_df = tillroll.read_numbered_lines(spark, path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32768"}):
        with pytest.raises(Exception, match="input changed"):
            numbered_df.collect()


def test_reads_gzip_with_mixed_line_endings_and_special_characters_in_file_name(
    spark, tmp_path
):
    name = "売上 1+1%41.csv.gz"
    (tmp_path / name).write_bytes(gzip.compress("\ufeffa\r\n\nb\rc".encode()))
    assert_same_rows(
        tillroll.read_numbered_lines(spark, str(tmp_path)).collect(),
        [(name, 1, "a"), (name, 2, ""), (name, 3, "b"), (name, 4, "c")],
    )


def test_archived_and_restored_files_have_same_line_numbers(spark, tmp_path):
    names = ("a.csv", "_b/c=%20.csv", "")
    expected = [
        (name, n, f"\ufeff{n}" if n % 3 else "") for name in names for n in range(1, 41)
    ]
    archived = [
        (name, number * 37 + 2**33, text) for name, number, text in reversed(expected)
    ]
    archive_df = spark.createDataFrame(archived, TABLE_SCHEMAS["receipt_text"])

    numbered_df = tillroll.number_records(archive_df, range_bytes=200)
    assert_same_rows(
        numbered_df.select("file_name", "line_no", "raw_line").collect(), expected
    )
    unpack_files(archive_df, str(tmp_path / "text"), piece_bytes=200)
    restored_df = tillroll.read_numbered_lines(spark, str(tmp_path / "text"))
    assert_same_rows(restored_df.collect(), expected)


def test_cleaned_report_merges_whitespace_variants(spark, tmp_path):
    names = ("a b", "a\u3000\tb", " a b")
    path = write_file(tmp_path / "a.csv", [line(item_name=name) for name in names])
    run_cleaned_report(spark, path, str(tmp_path / "cleaned"), str(tmp_path / "report"))
    assert_same_rows(
        read_report(spark, str(tmp_path / "report")).collect(),
        [(PUDDING, "a b", 2, 200), (PUDDING, " a b", 1, 100)],
    )


def test_archive_queries_preserve_file_name_and_line_number(
    spark, tmp_path, monkeypatch
):
    archived = [
        ("a.csv", 90, line()),
        ("b.csv", 0, line(item_count="x")),
        ("a.csv", 0, "short"),
    ]
    write_parquet(tmp_path / "receipt_text.parquet", "receipt_text", archived)
    output_paths = (str(tmp_path / name) for name in ("cleaned", "second", "direct"))
    monkeypatch.setattr(queries, "_new_output", lambda session: next(output_paths))
    queries.clean_then_item_sales(spark, str(tmp_path))
    cleaned_df = read_records(spark, str(tmp_path / "cleaned")).drop("clean_line")
    assert_same_rows(cleaned_df.collect(), [("a.csv", 2), ("b.csv", 1)])
    queries.item_sales(spark, str(tmp_path))
    rejected_df = tillroll.read_rejected(spark, str(tmp_path / "direct"))
    reasons = dict(rejected_df.select("file_name", "reject_reason").collect())
    assert reasons == {"a.csv": "incomplete", "b.csv": "bad_number"}


def test_cleaning_leaves_session_config_unchanged(spark, tmp_path):
    run_cleaning(spark, write_file(tmp_path / "a.csv", [line()]), str(tmp_path / "out"))
    assert "spark.sql.files.minPartitionNum" not in spark.conf.getAll


def test_no_report_is_written_if_cleaning_fails(spark, tmp_path):
    missing_path, cleaned_path, report_path = (
        str(tmp_path / name) for name in ("missing", "cleaned", "report")
    )
    run_cleaning(spark, write_file(tmp_path / "a.csv", [line()]), cleaned_path)
    with pytest.raises(AnalysisException):
        run_cleaned_report(spark, missing_path, cleaned_path, report_path)
    assert not (tmp_path / "report").exists()


def test_repair_fills_only_missing_fields(spark, tmp_path):
    catalog_df = spark.createDataFrame(
        [("J", "listed", None, "101", PUDDING, 100)], TABLE_SCHEMAS["product_catalog"]
    )
    suffixes = [
        ",J,100,1,100,,,",
        "own,J,100,1,100,M",
        ",K,100,1,100",
        ",J,100,1",
        CASES[3][0],
    ]
    path = write_file(tmp_path / "a.csv", [LINE_PREFIX + suffix for suffix in suffixes])
    repaired_df = run_repair(
        tillroll.read_numbered_lines(spark, path), catalog_df, str(tmp_path / "out")
    )
    assert {row.line_no: ",".join(row[2:]) for row in repaired_df.collect()} == {
        1: f"{LINE_PREFIX}listed,J,100,1,100,,101,{PUDDING}",
        2: f"{LINE_PREFIX}own,J,100,1,100,M,101,{PUDDING}",
    }
    unrepaired_df = spark.read.parquet(str(tmp_path / "out" / "unrepaired"))
    assert sorted(row.line_no for row in unrepaired_df.collect()) == [3, 4]
