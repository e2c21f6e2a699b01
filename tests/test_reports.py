"""Tests for the report DataFrame functions and jobs, using ten synthetic receipt lines."""

import pytest
from pyspark.errors import SparkRuntimeException

import tillroll
from tests.builders import (
    JELLY,
    PUDDING,
    RICE_BALL,
    line,
    make_lines_df,
    record,
    make_records_df,
    read_lines_by_file,
    read_output_lines,
    write_file,
)
from tests.compare import assert_same_rows
from tillroll import DESSERT_CATEGORIES, Selection
from tillroll.operators.reports import AGE, HOUR, ITEM, MONTH, REPORTS, SEX, TOTALS
from tillroll.operators.suite import SUITE, list_suite_slices
from tillroll.plans import suite
from tillroll.plans.reports import read_report, run_report, store_categories
from tillroll.plans.requests import run_requests
from tillroll.plans.tally import RejectedLinesError, read_rejected
from tillroll.sources.tables import TABLE_SCHEMAS

LINES = """\
駅前,1001,2015,04,01,3,0,08,15,00,1,2,プリンA,4900000000011,100,2,200,M1,101,チルドプリン
駅前,1001,2015,04,01,3,0,08,15,00,1,2,ゼリーB,4900000000028,150,1,150,M2,102,常温ゼリー
住宅,1002,2015,04,04,6,1,12,00,30,2,3,プリンA,4900000000011,100,3,270,M1,101,チルドプリン
住宅,1003,2015,05,11,1,0,08,45,10,2,3,プリンA,4900000000035,120,1,120,M3,101,チルドプリン
駅前,1004,2015,5,12,2,0,8,05,00,1,4,プリンA,4900000000011,100,1,100,M1,101,チルドプリン
駅前,1005,2015,05,12,2,0,19,30,00,0,9,ゼリーB,4900000000028,150,2,300,M2,102,常温ゼリー
駅前,1006,2015,05,13,3,0,19,31,00,2,1,ゼリーB,4900000000028,150,-1,-150,M2,102,常温ゼリー
住宅,1007,2015,06,01,1,0,07,00,00,1,3,おにぎりC,4900000000042,110,x,110,M4,900,おにぎり
住宅,1008,2015,06,01,1,0,07,10,00,1,3,プリンA,4900000000059,90,1,90,M1,102,常温ゼリー
駅前,1001,2015,04,01,3,0,08,15,00,1,2,プリンA,4900000000011,100,2,200,M1,101,チルドプリン
""".splitlines()

EXPECTED = {
    "item": [
        (PUDDING, "プリンA", 9, 890),
        (JELLY, "ゼリーB", 2, 300),
        (JELLY, "プリンA", 1, 90),
    ],
    "month": [
        (PUDDING, "プリンA", 7, 670, "04"),
        (PUDDING, "プリンA", 1, 120, "05"),
        (PUDDING, "プリンA", 1, 100, "5"),
        (JELLY, "ゼリーB", 1, 150, "04"),
        (JELLY, "ゼリーB", 1, 150, "05"),
        (JELLY, "プリンA", 1, 90, "06"),
    ],
    "hour": [
        (PUDDING, "プリンA", "08", 5, 520),
        (PUDDING, "プリンA", "12", 3, 270),
        (PUDDING, "プリンA", "8", 1, 100),
        (JELLY, "ゼリーB", "08", 1, 150),
        (JELLY, "ゼリーB", "19", 1, 150),
        (JELLY, "プリンA", "07", 1, 90),
    ],
    "sex": [
        ("1", PUDDING, "プリンA", 5, 500),
        ("1", JELLY, "ゼリーB", 1, 150),
        ("1", JELLY, "プリンA", 1, 90),
        ("2", PUDDING, "プリンA", 4, 390),
        ("2", JELLY, "ゼリーB", -1, -150),
    ],
    "age": [
        ("1", JELLY, "ゼリーB", -1, -150),
        ("2", PUDDING, "プリンA", 4, 400),
        ("2", JELLY, "ゼリーB", 1, 150),
        ("3", PUDDING, "プリンA", 4, 390),
        ("3", JELLY, "プリンA", 1, 90),
        ("4", PUDDING, "プリンA", 1, 100),
    ],
    "age_and_sex": [
        ("1", "2", JELLY, "ゼリーB", -1, -150),
        ("2", "1", PUDDING, "プリンA", 4, 400),
        ("2", "1", JELLY, "ゼリーB", 1, 150),
        ("3", "2", PUDDING, "プリンA", 4, 390),
        ("3", "1", JELLY, "プリンA", 1, 90),
        ("4", "1", PUDDING, "プリンA", 1, 100),
    ],
}
FUNCTIONS = {
    "item": tillroll.item_sales,
    "month": tillroll.item_sales_by_month,
    "hour": tillroll.item_sales_by_hour,
    "sex": tillroll.item_sales_by_sex,
    "age": tillroll.item_sales_by_age,
    "age_and_sex": tillroll.item_sales_by_age_and_sex,
}


@pytest.fixture
def records(spark):
    return tillroll.parse_records(make_lines_df(spark, LINES))


@pytest.fixture
def sales_file(tmp_path):
    return write_file(tmp_path / "in" / "sales.csv", LINES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("name", REPORTS)
def test_report_function(records, name):
    assert_same_rows(FUNCTIONS[name](records, strict=True).collect(), EXPECTED[name])


@pytest.mark.parametrize("name", REPORTS)
def test_report_job(spark, sales_file, out, name):
    run_report(spark, sales_file, str(out), REPORTS[name], strict=True)
    assert_same_rows(
        read_report(spark, str(out), REPORTS[name]).collect(), EXPECTED[name]
    )


def test_suite_matches_individual_reports(records):
    suite_df = tillroll.sales_report_suite(records)
    for report in SUITE:
        report_df = suite_df.filter(suite_df.report_name == report.name)
        actual = report_df.select(*report.slice_columns, *report.line).collect()
        assert_same_rows(actual, EXPECTED[report.name])


def test_strict_function_fails_on_invalid_number_only_in_selected_rows(records):
    assert tillroll.item_sales(records, [RICE_BALL]).collect() == []
    assert (
        tillroll.item_sales_by_sex(records, [RICE_BALL], ["2"], strict=True).collect()
        == []
    )
    with pytest.raises(SparkRuntimeException, match="bad_number"):
        tillroll.item_sales(records, [RICE_BALL], strict=True).collect()


def test_strict_function_fails_on_any_incomplete_line(spark):
    records = tillroll.parse_records(make_lines_df(spark, [*LINES, ""]))
    with pytest.raises(SparkRuntimeException, match="incomplete"):
        tillroll.item_sales(records, strict=True).collect()
    cleaned = tillroll.item_sales(tillroll.drop_incomplete(records), strict=True)
    assert_same_rows(cleaned.collect(), EXPECTED["item"])


def test_parse_measures_on_error_modes(spark):
    df = tillroll.select_measures(
        make_records_df(spark, [record(), record(item_count="1.0")])
    )
    valid_row = ("プリンA", 1, 100)
    invalid_row = ("プリンA", None, 100)
    assert tillroll.parse_measures(df).collect() == [valid_row, invalid_row]
    assert tillroll.parse_measures(df, on_error="drop").collect() == [valid_row]
    assert tillroll.parse_measures(df.limit(1), on_error="fail").collect() == [
        valid_row
    ]
    with pytest.raises(
        SparkRuntimeException, match="item_count is not an integer: '1.0'"
    ):
        tillroll.parse_measures(df, on_error="fail").collect()


def test_sums_do_not_overflow_at_32_bits(spark):
    records = make_records_df(spark, [record(item_count="2147483647")] * 2)
    assert tillroll.item_sales(records).first().total_count == 4294967294


def test_accepts_integer_measure_columns(spark):
    schema = "category string, item_name string, item_count int, line_price bigint"
    typed_df = spark.createDataFrame(
        [(PUDDING, "a", 1, 2**40), (PUDDING, "a", None, 5)], schema
    )
    assert tillroll.item_sales(typed_df).collect() == [(PUDDING, "a", 1, 2**40)]


def test_rejects_string_as_category_list(records):
    with pytest.raises(TypeError):
        tillroll.item_sales(records, PUDDING)


@pytest.mark.parametrize(
    ("report", "folder", "expected"),
    [
        (ITEM, "", ["プリンA\t9\t890"]),
        (
            MONTH,
            "",
            ["プリンA\t7\t670\t04", "プリンA\t1\t120\t05", "プリンA\t1\t100\t5"],
        ),
        (
            HOUR,
            "",
            ["プリンA\t08\t5\t520", "プリンA\t12\t3\t270", "プリンA\t8\t1\t100"],
        ),
        (SEX, "buyer_sex=2", ["プリンA\t4\t390"]),
        (AGE, "buyer_age=1", []),
    ],
)
def test_output_layout(spark, sales_file, out, report, folder, expected):
    run_report(spark, sales_file, str(out), report)
    assert read_output_lines(out / folder / f"category={PUDDING}") == expected


def test_names_are_stored_unchanged_and_in_byte_order(spark, tmp_path, out):
    names = ["🍮", "ｱ", " padded ", 'a"b', "", "tab\t1\t2", "B", "a", "#"]
    run_report(
        spark,
        write_file(tmp_path / "a.csv", [line(item_name=n) for n in names]),
        str(out),
    )
    expected = [f"{name}\t1\t100" for name in sorted(names, key=str.encode)]
    assert read_output_lines(out / f"category={PUDDING}") == expected
    assert {row.item_name for row in read_report(spark, str(out)).collect()} == set(
        names
    )


@pytest.mark.parametrize(("pattern", "units"), [("", 3), ("a.csv", 1), ("*.csv", 2)])
def test_input_accepts_directory_file_or_glob(spark, tmp_path, out, pattern, units):
    for name in ("a.csv", "b.csv", "older/c.txt"):
        write_file(tmp_path / "in" / name, [line()])
    run_report(spark, str(tmp_path / "in" / pattern), str(out))
    assert read_report(spark, str(out)).first().total_count == units


def test_rerun_overwrites_only_selected_partitions_even_if_empty(
    spark, tmp_path, sales_file, out
):
    pudding_dir = out / f"category={PUDDING}"
    jelly_dir = out / f"category={JELLY}"
    run_report(spark, sales_file, str(out))
    files_before = read_lines_by_file(pudding_dir)

    new_file = write_file(
        tmp_path / "newer.csv", [line(), line(item_name="new", category=JELLY)]
    )
    run_report(spark, new_file, str(out), ITEM, Selection([JELLY]))
    assert read_output_lines(jelly_dir) == ["new\t1\t100"]

    run_report(
        spark, write_file(tmp_path / "none.csv", []), str(out), ITEM, Selection([JELLY])
    )
    assert read_output_lines(jelly_dir) == []
    assert read_lines_by_file(pudding_dir) == files_before


def test_category_value_cannot_cause_path_traversal(spark, tmp_path, sales_file, out):
    malicious_category = f"x/../category={PUDDING}"
    run_report(spark, sales_file, str(out))
    for lines in ([line(category=malicious_category)], []):
        path = write_file(tmp_path / "a.csv", lines)
        run_report(spark, path, str(out), ITEM, Selection([malicious_category]))
        expected = EXPECTED["item"] + [(malicious_category, "プリンA", 1, 100)] * len(
            lines
        )
        assert_same_rows(read_report(spark, str(out)).collect(), expected)


def test_rejected_lines_are_quarantined(spark, tmp_path, out):
    invalid = line(item_count="x")
    unselected = line(item_count="x", buyer_sex="0")
    path = write_file(tmp_path / "a.csv", [*LINES, "", "", invalid, unselected])
    run_report(spark, path, str(out), SEX)
    rejected = spark.read.parquet(str(out / "_rejected")).drop("buyer_sex")
    source = ("a.csv", f"file:{path}")
    assert_same_rows(
        rejected.collect(),
        [
            (*source, "", "incomplete", 2, None),
            (*source, invalid, "bad_number", 1, PUDDING),
        ],
    )


@pytest.mark.parametrize("job", [run_report, suite.run_suite])
def test_rerun_overwrites_rejects_only_for_selected_categories(
    spark, tmp_path, out, job
):
    invalid_pudding = line(item_count="x")
    invalid_jelly = line(item_count="x", category=JELLY)
    job(
        spark,
        write_file(tmp_path / "a.csv", [invalid_pudding, invalid_jelly, "short"]),
        str(out),
    )
    job(
        spark,
        write_file(tmp_path / "b.csv", []),
        str(out),
        selection=Selection([JELLY]),
    )
    rejected = read_rejected(spark, str(out)).collect()
    assert rejected == [("a.csv", invalid_pudding, "bad_number", 1, PUDDING)]


def test_read_rejected_is_empty_after_clean_run(spark, sales_file, out):
    run_report(spark, sales_file, str(out))
    assert read_rejected(spark, str(out)).collect() == []


def test_tabs_and_byte_order_marks_round_trip_across_reruns(spark, tmp_path, out):
    keys = [("a", "b\t08"), ("a\tb", "08"), ("a", "1\t2\t3")]
    sales = [(PUDDING, *key) for key in keys] + [
        (JELLY, "\N{ZERO WIDTH NO-BREAK SPACE}X", "")
    ]
    lines = [
        line(category=c, item_name=name, sale_month=t, sale_hour=t)
        for c, name, t in sales
    ]
    path = write_file(tmp_path / "a.csv", lines)
    expected = [(*key, 1, 100) for key in sales]
    for report in (MONTH, HOUR):
        for selection in (Selection(), Selection([JELLY])):
            run_report(spark, path, str(out / report.name), report, selection)
        report_df = read_report(spark, str(out / report.name), report)
        assert_same_rows(report_df.select(*report.keys, *TOTALS).collect(), expected)
    suite.run_suite(spark, path, str(out / "suite"))
    time_reports_df = suite.read_suite(spark, str(out / "suite")).dropna(
        subset="time_value"
    )
    assert_same_rows(
        time_reports_df.drop("report_name", "buyer_flag").collect(), expected * 2
    )


def test_job_count_does_not_scale_with_cleared_partitions(spark, tmp_path):
    def count_jobs_to_clear(num_categories: int) -> int:
        output = str(tmp_path / str(num_categories))
        sc = spark.sparkContext
        categories = spark.range(num_categories).selectExpr("string(id) AS category")
        lines = [line(category=str(i)) for i in range(num_categories)]
        store_categories(make_lines_df(spark, lines), output, categories)
        assert read_report(spark, output).count() == num_categories
        sc.setLocalProperty("spark.jobGroup.id", output)
        store_categories(make_lines_df(spark, lines[:1]), output, categories)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert read_report(spark, output).collect() == [("0", "プリンA", 1, 100)]
        return len(sc.statusTracker().getJobIdsForGroup(output))

    assert count_jobs_to_clear(60) < count_jobs_to_clear(2) + 10


def test_strict_job_preserves_existing_report_on_failure(
    spark, tmp_path, sales_file, out
):
    run_report(spark, sales_file, str(out))
    path = write_file(tmp_path / "a.csv", [line(), "cut,short"])
    with pytest.raises(RejectedLinesError, match="cut,short"):
        run_report(spark, path, str(out), strict=True)
    assert_same_rows(read_report(spark, str(out)).collect(), EXPECTED["item"])


def test_quoted_input_preserves_commas_and_rejects_malformed_quotes(
    spark, tmp_path, out
):
    malformed_lines = [line(item_name='"open'), line(item_name='"a"b')]
    path = write_file(
        tmp_path / "a.csv", [line(item_name='"a, ""b"""'), *malformed_lines]
    )
    run_report(spark, path, str(out), quoted=True)
    assert read_report(spark, str(out)).collect() == [(PUDDING, 'a, "b"', 1, 100)]
    rejected = spark.read.parquet(str(out / "_rejected")).select(
        "raw_line", "reject_reason"
    )
    assert_same_rows(
        rejected.collect(), [(text, "malformed") for text in malformed_lines]
    )


def test_suite_job_writes_all_63_partitions(spark, sales_file, out):
    suite.run_suite(spark, sales_file, str(out))
    assert len(list(out.glob("report_name=*/buyer_flag=*/category=*"))) == 63
    hour_dir = out / "report_name=hour" / "buyer_flag=all" / f"category={JELLY}"
    assert read_output_lines(hour_dir) == [
        "ゼリーB\t08\t1\t150",
        "ゼリーB\t19\t1\t150",
        "プリンA\t07\t1\t90",
    ]


def test_strict_suite_writes_nothing_on_failure(spark, tmp_path, out):
    with pytest.raises(RejectedLinesError):
        suite.run_suite(
            spark, write_file(tmp_path / "a.csv", [*LINES, ""]), str(out), strict=True
        )
    assert not out.exists()


def test_resume_suite_writes_only_pending_partitions(
    spark, tmp_path, sales_file, out, monkeypatch
):
    lines = tillroll.read_lines(spark, sales_file)
    completed_dir = out / "report_name=item" / "buyer_flag=all" / f"category={PUDDING}"
    partial_dir = (
        out
        / "report_name=hour"
        / "buyer_flag=all"
        / f"category={DESSERT_CATEGORIES[0]}"
    )
    original_write_suite = suite.write_suite

    def interrupt_hour_report(totals, output, slices):
        if slices[0].report_name == "hour":
            write_file(partial_dir / "part-torn.txt", ["half a li"])
            raise InterruptedError
        original_write_suite(totals, output, slices)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(suite, "write_suite", interrupt_hour_report)
        suite.resume_suite(lines, str(out), "night")
    files_before = read_lines_by_file(completed_dir)

    assert suite.resume_suite(lines, str(out), "night") == list_suite_slices(
        reports=SUITE[2:]
    )
    assert suite.resume_suite(lines, str(out), "night") == []
    assert read_lines_by_file(completed_dir) == files_before
    assert read_output_lines(partial_dir) == []
    suite.run_suite(spark, sales_file, str(tmp_path / "whole"))
    expected_manifest = suite.suite_manifest(spark, str(tmp_path / "whole")).collect()
    assert len(expected_manifest) == 63
    assert_same_rows(suite.suite_manifest(spark, str(out)).collect(), expected_manifest)


def test_exported_files_match_returned_lines_in_order(spark, out):
    rows = [
        record(item_name=n, sale_month=m)
        for n in ("A B", "A", None)
        for m in ("5", "04")
    ]
    result = suite.export_suite(make_records_df(spark, rows), str(out))
    month_rows = result.filter("report_name = 'month'").orderBy("line_no").collect()
    expected = [
        f"{name}\t1\t100\t{month}" for name in ("", "A", "A B") for month in ("04", "5")
    ]
    assert [row.report_line for row in month_rows] == expected
    assert (
        read_output_lines(out / f"report_name=month/buyer_flag=all/category={PUDDING}")
        == expected
    )


def test_each_request_gets_a_partition_or_is_listed_as_unanswered(spark, out):
    request_rows = [
        (1, "sex", PUDDING, "2"),
        (2, "sex", PUDDING, "2"),
        (3, "weekly", PUDDING, None),
    ]
    requests = spark.createDataFrame(request_rows, TABLE_SCHEMAS["report_requests"])
    run_requests(make_lines_df(spark, LINES), requests, str(out))
    assert {path.name for path in out.glob("request_id=*")} == {
        "request_id=1",
        "request_id=2",
    }
    assert read_output_lines(out / "request_id=2") == ["プリンA\t4\t390"]
    assert spark.read.parquet(str(out / "_unanswered")).collect() == request_rows[2:]
