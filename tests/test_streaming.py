"""Test streaming jobs across restarts with synthetic late, duplicate and out-of-order messages."""

from datetime import datetime, timedelta

import pytest

from tests.awkward import write_parquet
from tests.builders import JELLY, PUDDING, line, read_output_lines, write_file
from tests.compare import assert_matches_sql, assert_same_rows
from tillroll.crosscheck import crosscheck_sql
from tillroll.sources.tables import read_table
from tillroll.streaming import monitoring
from tillroll.streaming.monitoring import (
    CleanRecordsStream,
    FeedHealthStream,
    PriceAlertStream,
)
from tillroll.streaming.receipts import ReceiptTotalsStream, ReceiptUpsertStream
from tillroll.streaming.replay import replay
from tillroll.streaming.sales import (
    HourlySalesStream,
    ItemSalesStream,
    ReportSuiteStream,
    TrendingItemsStream,
)

SOLD_AT = datetime(2024, 4, 1, 8, 15)


def message(number: int, minutes: float = 0, **changes: str) -> tuple:
    return number, SOLD_AT + timedelta(minutes=minutes), line(**changes)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Write rows to a job's input directory, run it from its checkpoint and return its result."""
    input_dir = tmp_path / "inbox"

    def run(job, *rows):
        batch_path = input_dir / f"delivery-{len(list(input_dir.glob('*')))}"
        if job.source == "receipt_text":
            write_file(batch_path, [row[-1] for row in rows])
        else:
            write_parquet(batch_path, job.source, list(rows))
        job.catch_up(str(input_dir), state_partitions=2)
        return job.read().collect()

    return run


def test_messages_are_counted_exactly_once_regardless_of_lateness(spark, path, deliver):
    job = ItemSalesStream(spark, path)
    one_year = 365 * 24 * 60
    deliver(job, message(1), message(2, one_year), message(3, category=JELLY))
    totals = deliver(job, message(1), message(4, -one_year))
    assert (PUDDING, "プリンA", 3, 300, SOLD_AT + timedelta(days=365)) in totals
    assert spark.read.parquet(f"{path}/totals/data/_version=1").count() == 1


def test_duplicate_messages_are_partially_deduplicated_before_shuffle(
    spark, tmp_path, path
):
    job = ItemSalesStream(spark, path)
    write_parquet(
        tmp_path / "inbox" / "flood", job.source, [message(1)] * 50_000 + [message(2)]
    )
    query = job.start(str(tmp_path / "inbox"), state_partitions=2)
    query.awaitTermination()
    assert job.read().first().total_count == 2
    metrics = {state.operatorName: state for state in query.lastProgress.stateOperators}
    assert metrics["dedupe"].customMetrics["numDroppedDuplicateRows"] < 50


def test_watermark_bounds_state_without_double_counting(spark, tmp_path, path, deliver):
    job = ItemSalesStream(spark, path)
    one_day = 24 * 60
    job.forget_after = "2 days"
    deliver(job, *map(message, range(100)), message(100, 5 * one_day))
    write_parquet(
        tmp_path / "inbox" / "more", job.source, [message(7), message(101, 4 * one_day)]
    )
    query = job.start(str(tmp_path / "inbox"))
    query.awaitTermination()
    assert job.read().first().total_count == 102
    metrics = {state.operatorName: state for state in query.lastProgress.stateOperators}
    assert metrics["dedupe"].numRowsTotal == 2


def test_every_message_is_counted_or_recorded_as_dropped_by_watermark(
    spark, path, deliver
):
    job = CleanRecordsStream(spark, path)
    one_day = 24 * 60
    job.forget_after = "2 days"
    deliver(job, message(1, 5 * one_day), message(2))
    late_messages = [message(3), message(4, 3 * one_day)]
    counted = deliver(job, *late_messages, message(5, 3 * one_day + 1 / 60))
    assert sorted(row.message_id for row in counted) == [1, 2, 5]
    assert_same_rows(job.forgotten.read().collect(), late_messages)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (TrendingItemsStream, "stream_trending_items"),
        (FeedHealthStream, "stream_feed_health"),
        (ReceiptTotalsStream, "stream_receipt_totals"),
    ],
)
def test_results_are_unchanged_for_data_within_watermark(
    spark, awkward_dir, path, kind, query
):
    job = kind(spark, path)
    job.forget_after = "30 days"
    result = replay(job, read_table(spark, awkward_dir, job.source))
    assert_matches_sql(result, crosscheck_sql("streaming", query), awkward_dir)


def test_late_lines_go_to_the_side_output_once(spark, path, deliver):
    job = HourlySalesStream(spark, path)
    late = message(2, 120.01)
    deliver(job, message(1, 120), late)
    assert deliver(job, late, message(3, -5)) == [
        (PUDDING, datetime(2024, 4, 1, 8), 2, 2, 200, 1)
    ]
    assert job.late.read().drop("sold_at").collect() == [late]


def test_late_message_merges_two_sessions(spark, path, deliver):
    job = ReceiptTotalsStream(spark, path)
    assert len(deliver(job, message(1, 0), message(2, 60), message(3, 90.01))) == 3
    last_ts = SOLD_AT + timedelta(minutes=90.01)
    assert_same_rows(
        deliver(job, message(4, 30)),
        [
            ("1001", SOLD_AT, SOLD_AT + timedelta(hours=1), 3, 3, 300),
            ("1001", last_ts, last_ts, 1, 1, 100),
        ],
    )


def test_trending_items_are_removed_when_outranked_or_returned(spark, path, deliver):
    def send_and_get_top_items(number, name, units):
        rows = deliver(job, message(number, item_name=name, item_count=units))
        return [row.item_name for row in rows]

    job = TrendingItemsStream(spark, path, places=1)
    assert send_and_get_top_items(1, "a", "1") == ["a"] * 4
    assert send_and_get_top_items(2, "b", "2") == ["b"] * 4
    assert send_and_get_top_items(3, "b", "-2") == ["a"] * 4
    assert send_and_get_top_items(4, "a", "-1") == []


def test_stale_version_does_not_restore_voided_receipt(spark, path, deliver):
    job = ReceiptUpsertStream(spark, path)
    deliver(job, (1, SOLD_AT, "r", []))
    stored = deliver(
        job, (2, SOLD_AT - timedelta(days=1), "r", [line()]), (1, SOLD_AT, "r", [])
    )
    assert stored == [("r", 1, SOLD_AT, 2, True, 0, 0, 0)]


def test_clean_and_quarantined_messages_are_stored_separately(spark, path, deliver):
    job = CleanRecordsStream(spark, path)
    deliver(job, message(1), (2, SOLD_AT, None), (3, SOLD_AT, "short"))
    assert job.clean.read().collect() == [(1, True, 20, line())]
    assert sorted(row.message_id for row in job.quarantine.read().collect()) == [2, 3]


def test_published_reports_are_updated_after_each_batch(spark, tmp_path, path):
    job = ReportSuiteStream(spark, path, publish_to=str(tmp_path / "reports"))
    for name in ("a.csv", "b.csv"):
        write_file(tmp_path / "inbox" / name, [line(), "short"])
    job.catch_up(str(tmp_path / "inbox"), max_files_per_batch=1)
    assert job.totals.last_version() == 1
    assert sorted(row.file_name for row in job.rejected.read().collect()) == [
        "a.csv",
        "b.csv",
    ]
    monthly_dir = (
        tmp_path / f"reports/report_name=month/buyer_flag=all/category={PUDDING}"
    )
    assert read_output_lines(monthly_dir) == ["プリンA\t2\t200\t04"]


def test_alerts_are_the_same_with_a_catalog_too_large_to_broadcast(
    spark, awkward_dir, path, monkeypatch
):
    monkeypatch.setattr(monitoring, "fits_broadcast", lambda table: False)
    job = PriceAlertStream(
        spark, path, read_table(spark, awkward_dir, "product_catalog")
    )
    alerts = replay(job, read_table(spark, awkward_dir, job.source))
    assert_matches_sql(
        alerts, crosscheck_sql("streaming", "stream_price_alerts"), awkward_dir
    )


def test_stream_leaves_session_config_unchanged(spark, path, deliver):
    original_conf = spark.conf.getAll
    deliver(ItemSalesStream(spark, path), message(1))
    assert spark.conf.getAll == original_conf
