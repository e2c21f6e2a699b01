"""Physical plan checks that keep jobs efficient at scale: few scans and shuffles, no Python UDFs."""

import re

import pytest

import tillroll
from tests.builders import line, write_file
from tillroll.catalog import QUERIES
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.reports import REPORTS, sales_report, validate_sales_lines
from tillroll.session import session_settings
from tillroll.sources.tables import receipt_rows


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def sales_file(tmp_path):
    return write_file(tmp_path / "a.csv", [line()])


@pytest.mark.parametrize("name", [*REPORTS, "suite"])
def test_report_uses_one_scan_and_one_shuffle_of_partial_sums(
    spark, plan, sales_file, name
):
    records = tillroll.parse_records(tillroll.read_lines(spark, sales_file))
    if name == "suite":
        plan_text = plan(tillroll.sales_report_suite(records))
    else:
        plan_text = plan(sales_report(records, REPORTS[name]))
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 1
    assert "partial_sum" in plan_text.partition("Exchange")[2]
    assert "Python" not in plan_text


def test_table_report_uses_predicate_pushdown_and_column_pruning(spark, plan, data_dir):
    plan_text = plan(tillroll.item_sales(receipt_rows(spark, data_dir)))
    assert "PushedFilters: [In(category" in plan_text
    columns = re.findall(r"(\w+):string", plan_text.partition("ReadSchema")[2])
    assert columns == ["item_name", "item_count", "line_price", "category"]


def test_lines_are_filtered_before_a_single_split_step(spark, plan, sales_file):
    nodes = plan(
        validate_sales_lines(tillroll.read_lines(spark, sales_file))
    ).splitlines()
    [split_index] = [i for i, node in enumerate(nodes) if "split(" in node]
    assert any(
        "Filter" in node and "FileScan" not in node for node in nodes[split_index + 1 :]
    )


def test_cleaning_does_not_shuffle_or_split_lines(spark, plan, sales_file):
    plan_text = plan(clean_lines(tillroll.read_numbered_lines(spark, sales_file)))
    assert not re.search(r"\bExchange|split\(|Python", plan_text)


def test_top_items_uses_partial_window_group_limit(spark, plan, data_dir):
    plan_text = plan(QUERIES["top_items_by_segment"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "category_price_index",
        "category_sales_cube",
        "daily_sales_spikes",
        "field_profile",
        "item_sales_gaps",
        "match_returns_to_sales",
        "offer_uplift",
        "price_elasticity",
        "weekly_traffic",
        "yearly_revenue_bridge",
    ],
)
def test_records_are_scanned_once_and_aggregated_before_shuffle(
    spark, plan, awkward_dir, name
):
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    [scan] = re.finditer(r"FileScan .*receipt_rows\.parquet", plan_text)
    assert "partial_" in plan_text[: scan.start()].rpartition("Exchange")[2]
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python", plan_text
    )
