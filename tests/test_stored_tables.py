"""Tests for incrementally updated tables: retries, interrupted writes and duplicate input."""

from datetime import datetime

import pytest

from tests.builders import (
    JELLY,
    PUDDING,
    time_fields,
    line,
    make_lines_df,
    record,
    make_records_df,
    stop_at_commit,
    write_file,
)
from tests.compare import assert_same_rows
from tillroll import Selection
from tillroll.cli import main
from tillroll.plans.incremental import IncrementalItemSales, SelectionChangedError
from tillroll.plans.loading import TypedReceipts, load_records
from tillroll.plans.resends import RecordTable
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.sinks.versioned import AppendTable, CommitLog, KeyedTable
from tillroll.sources.deliveries import FileLedger
from tillroll.sources.literals import literal_table
from tillroll.sources.tables import TABLE_SCHEMAS

SCHEMA = "key string, amount bigint"


def test_commit_log_finds_latest_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    for version in range(20):
        assert log.last_version() == version - 1
        log.commit(version, {"note": "済"})
    assert log.record(7) == {"note": "済"}
    with pytest.raises(FileExistsError):
        log.commit(7, {})


def test_append_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    with stop_at_commit(str(tmp_path)):
        table.append(df, 0)
    assert table.read().collect() == []
    for version in (0, 0, 1, 1):
        table.append(df, version)
    assert table.read().count() == 2
    for version in (0, 3):
        with pytest.raises(ValueError, match="cannot take version"):
            table.append(df, version)


def test_upsert_replaces_all_rows_of_a_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], SCHEMA), 0)
    table.upsert(spark.createDataFrame([("a", 4), ("c", 5), ("c", 6)], SCHEMA), 1)
    assert_same_rows(table.read().collect(), [("a", 4), ("b", 3), ("c", 5), ("c", 6)])


def test_accumulate_is_correct_after_compaction_and_retries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    live_versions = []
    for version in (0, 1, 1, 2, 2, 3, 4, 5, 6):
        table.accumulate(
            spark.createDataFrame([("all", 1), (str(version), 10)], SCHEMA), version
        )
        live_versions.append(table.live_versions())
    assert_same_rows(
        table.read().collect(), [("all", 7), *[(str(n), 10) for n in range(7)]]
    )
    assert live_versions == [
        [0],
        [1],
        [1],
        [1, 2],
        [1, 2],
        [3],
        [3, 4],
        [3, 5],
        [3, 5, 6],
    ]


def test_lookup_prunes_files_and_filters_before_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=8)
    for version in range(17):
        ids = spark.range(1000 + 100 * version, 1100 + 100 * version, numPartitions=1)
        table.upsert(ids.selectExpr("string(id) AS key", "id AS amount"), version)
    result = table.lookup(literal_table(spark, ["key"], [["1003"], ["2699"], ["9999"]]))
    assert_same_rows(result.collect(), [("1003", 1003), ("2699", 2699)])
    assert (len(result.inputFiles()), len(table.read().inputFiles())) == (2, 17)
    result.select("*").explain()
    assert (
        "LeftSemi" in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )


def test_append_table_reads_committed_versions_from_single_root_path(
    spark, tmp_path, capsys
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    df = spark.range(1)
    for version in range(3):
        table.append(df, version)
    with stop_at_commit(str(tmp_path)):
        table.append(df, 3)
    assert table.read().count() == 3
    table.read().explain()
    assert "(1 paths)" in capsys.readouterr().out


def test_ledger_yields_each_file_once_in_bounded_batches(spark, tmp_path):
    for name in ("1/a.csv", "1/b[x].csv", "2/c.csv", "2/d.csv", "2/e.csv"):
        write_file(tmp_path / "in" / name, [name])
    ledger = FileLedger(spark, str(tmp_path / "ledger"))
    batches = list(ledger.deliveries(str(tmp_path / "in"), max_files=2))
    contents = [spark.read.text(batch.paths).collect() for batch in batches]
    assert [sorted(row.value for row in rows) for rows in contents] == [
        ["1/a.csv", "1/b[x].csv"],
        ["2/c.csv", "2/d.csv"],
        ["2/e.csv"],
    ]
    assert list(ledger.deliveries(str(tmp_path / "in"))) == []


@pytest.mark.parametrize("command", ["load", "increment", "clean", "parse"])
def test_duplicate_file_names_are_rejected_before_writing(
    spark, tmp_path, capsys, command
):
    write_file(tmp_path / "in/east/sales.csv", [line()] * 2)
    write_file(tmp_path / "in/west/sales.csv", [line(item_name="other")] * 3)
    assert main([command, str(tmp_path / "in"), str(tmp_path / "out")]) == 1
    assert "west/sales.csv have the same name" in capsys.readouterr().err
    assert not list(tmp_path.rglob("part-*"))


def test_incremental_report_rejects_changed_categories(spark, tmp_path):
    sales_file = write_file(tmp_path / "a.csv", [line()])
    path = str(tmp_path / "report")
    IncrementalItemSales(spark, path, Selection([PUDDING, JELLY])).update(sales_file)
    IncrementalItemSales(spark, path, Selection([JELLY, PUDDING, JELLY])).update(
        sales_file
    )
    with pytest.raises(SelectionChangedError):
        IncrementalItemSales(spark, path).update(sales_file)


@pytest.mark.parametrize("stop", ["ledger/claimed", "totals", "ledger/done"])
def test_incremental_report_counts_each_file_exactly_once_after_crash(
    spark, tmp_path, stop
):
    input_dir = tmp_path / "in"
    path = tmp_path / "report"
    report = IncrementalItemSales(spark, str(path))
    write_file(input_dir / "a.csv", [line(), line()])
    report.update(str(input_dir))
    write_file(input_dir / "b.csv", [line(), line(sale_month="4")])
    with stop_at_commit(str(path / stop)):
        report.update(str(input_dir))

    write_file(input_dir / "a.csv", [line(item_name="never read")])
    write_file(input_dir / "c.csv", [line()])
    for _ in range(2):
        IncrementalItemSales(spark, str(path)).update(str(input_dir))
    assert_same_rows(
        report.read().collect(),
        [(PUDDING, "プリンA", "04", 4, 400, 3), (PUDDING, "プリンA", "4", 1, 100, 1)],
    )


def test_load_records_overwrites_existing_table(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        stored = load_records(
            spark, write_file(tmp_path / name, [""]), str(tmp_path / "table")
        )
    assert stored.collect() == [("b.csv", 1, 1, "", *[None] * 19)]


def test_typed_load_quarantines_with_first_reason_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    path = tmp_path / "typed"
    invalid_lines = [
        "short",
        line(sale_day="31", item_count="x"),
        line(line_price="1.0"),
    ]
    write_file(
        input_dir / "a.csv",
        [line(unit_price="?", item_name="a\u3000b"), *invalid_lines],
    )
    receipts = TypedReceipts(spark, str(path))
    receipts.load(str(input_dir))

    write_file(input_dir / "b.csv", [line(), line(sale_month="5")])
    with stop_at_commit(str(path / "ledger/done")):
        receipts.load(str(input_dir))
    assert receipts.read().count() == 1
    for _ in range(2):
        receipts.load(str(input_dir))

    loaded = receipts.read().select(
        "file_name", "line_no", "sold_in", "item_name", "unit_price"
    )
    assert_same_rows(
        loaded.collect(),
        [
            ("a.csv", 1, "2024-04", "a b", None),
            ("b.csv", 1, "2024-04", "プリンA", 100),
            ("b.csv", 2, "2024-05", "プリンA", 100),
        ],
    )
    assert_same_rows(
        receipts.read_quarantine().collect(),
        zip(
            ["a.csv"] * 3,
            [2, 3, 4],
            invalid_lines,
            ["incomplete", "bad_time", "bad_number"],
        ),
    )


def test_warehouse_surrogate_keys_are_stable_across_crashes_retries_and_loads(
    spark, tmp_path
):
    warehouse = SalesWarehouse(spark, str(tmp_path / "stars"))
    first = write_file(
        tmp_path / "a.csv", [line(item_name="m\tn"), line(item_name="m n"), "short"]
    )
    second = make_lines_df(
        spark, [line(item_name="m n"), line(item_name="a", buyer_sex=""), None]
    )
    assert main(["warehouse", first, str(tmp_path / "stars"), "1"]) == 0
    with stop_at_commit(str(tmp_path / "stars/sales")):
        warehouse.load(second, 2)
    for load_no in (2, 2, 1):
        warehouse.load(second, load_no)
    totals = warehouse.product_totals()
    actual = totals.select(
        "product_key", "item_name", "first_load", "fact_count"
    ).collect()
    assert_same_rows(actual, [(1, "m n", 1, 3), (2, "a", 2, 1)])
    buyers = warehouse.dimensions["buyer_group"].read().collect()
    assert_same_rows(buyers, [(1, "1", "2", 1), (2, "", "2", 2)])
    assert warehouse.set_aside.read().count() == 2
    with pytest.raises(ValueError, match="the next load is number 3"):
        warehouse.load(second, 4)


class TestResends:
    ORIGINAL = [
        ("1", "old", None),
        ("1", "old", None),
        ("2", "old", None),
        (None, "old", None),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        sale_dates = ["2024-01-05", "2024-01-05", "2024-02-05", "2024-01-05"]
        rows = [
            record(receipt_id=receipt_id, item_name=name, **time_fields(sale_date))
            for (receipt_id, name, _), sale_date in zip(self.ORIGINAL, sale_dates)
        ]
        table = RecordTable(spark, str(tmp_path / "table"))
        table.create(make_records_df(spark, rows))
        return table

    @pytest.fixture
    def merge(self, spark, tmp_path, table):
        def merge_resends(*resends):
            rows = [
                (resend_id, datetime(2025, 1, day), *rest)
                for resend_id, day, *rest in resends
            ]
            batch = spark.createDataFrame(rows, TABLE_SCHEMAS["receipt_resends"])
            table.merge(batch, str(tmp_path / "aside"))
            return self.content(table)

        return merge_resends

    @staticmethod
    def content(table):
        return table.read().select("receipt_id", "item_name", "resend_id").collect()

    def test_latest_version_wins_across_merges(self, merge):
        newer = (5, 9, "1", [line(item_name="new")])
        void = (6, 9, "2", [])
        expected = [("1", "new", 5), (None, "old", None)]
        assert_same_rows(merge(newer, void), expected)
        assert_same_rows(merge(newer, void), expected)
        assert_same_rows(merge((7, 8, "1", [line()]), (8, 8, "2", [line()])), expected)

    def test_merge_does_not_rewrite_existing_files(self, table, merge):
        files_before = set(table.read().inputFiles())
        merge((5, 9, "1", [line()]))
        assert files_before and files_before <= set(table.read().inputFiles())

    def test_compaction_does_not_affect_rows_or_later_merges(self, table, merge):
        merged = merge((5, 9, "1", [line(item_name="new")] * 2), (6, 9, "2", []))
        table.compact()
        assert_same_rows(self.content(table), merged)
        assert_same_rows(merge((7, 8, "2", [line()])), merged)
        latest_resend = (8, 10, "1", [line(item_name="newest")])
        assert_same_rows(
            merge(latest_resend), [("1", "newest", 8), (None, "old", None)]
        )

    def test_merge_requires_existing_table(self, spark, tmp_path):
        resends = spark.createDataFrame([], TABLE_SCHEMAS["receipt_resends"])
        with pytest.raises(FileNotFoundError):
            RecordTable(spark, str(tmp_path / "missing")).merge(
                resends, str(tmp_path / "aside")
            )

    def test_invalid_input_is_quarantined(self, spark, tmp_path, merge):
        merge(
            (1, 9, "", [line()]),
            (2, 9, "1", None),
            (3, 9, "9", [line(), "short", None]),
        )
        ignored = spark.read.parquet(str(tmp_path / "aside/ignored"))
        assert sorted(row.resend_id for row in ignored.collect()) == [1, 2]
        skipped = spark.read.parquet(str(tmp_path / "aside/skipped"))
        assert_same_rows(skipped.collect(), [("9", 3, "short"), ("9", 3, None)])

    def test_interrupted_compaction_leaves_table_intact(self, tmp_path, table, merge):
        merged = merge((5, 9, "1", [line(item_name="new")]))
        with stop_at_commit(str(tmp_path / "table")):
            table.compact()
        assert_same_rows(self.content(table), merged)
        table.compact()
        assert_same_rows(self.content(table), merged)

    @pytest.mark.parametrize("committed", [False, True])
    def test_interrupted_merge_is_atomic(self, tmp_path, table, merge, committed):
        resend = (5, 9, "1", [line(item_name="new")])
        merged = [("1", "new", 5), *self.ORIGINAL[2:]]
        with stop_at_commit(str(tmp_path / "table"), after=committed):
            merge(resend)
        assert_same_rows(self.content(table), merged if committed else self.ORIGINAL)
        assert_same_rows(merge(resend), merged)
