"""Boundary tests for named queries on small synthetic inputs, with hand-computed results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward import write_parquet
from tests.builders import JELLY, PUDDING, RICE_BALL, time_fields, line, record
from tests.compare import assert_same_rows
from tillroll.analytics.differences import with_q_values
from tillroll.catalog import QUERIES

MONDAY = date(2024, 1, 1)


def day(days: int) -> date:
    return MONDAY + timedelta(days)


def make_sale(on: int | str = 0, **overrides) -> dict:
    """Build a record for a day offset or timestamp, converting non-null overrides to strings."""
    timestamp = day(on).isoformat() if isinstance(on, int) else on
    fields = {
        name: value if value is None else str(value)
        for name, value in overrides.items()
    }
    return record(**time_fields(timestamp) | fields)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on records or the raw lines of one file, and assert on the selected columns."""

    def assert_query(
        name: str, rows: list, columns: str, expected, where: str = "true", **tables
    ):
        if isinstance(rows[0], str):
            tables["receipt_text"] = [
                ("a.csv", offset, text) for offset, text in enumerate(rows)
            ]
        else:
            tables["receipt_rows"] = [tuple(row.values()) for row in rows]
        for table, table_rows in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", table, table_rows)
        result_df = QUERIES[name](spark, str(tmp_path)).filter(where)
        assert_same_rows(result_df.select(columns.split()).collect(), expected)

    return assert_query


def test_abc_classes_change_at_exactly_70_and_90_percent(check):
    prices = {"a": 69, "b": 10, "c": 10, "d": 10, "e": 1, "none": 0, "less": -5}
    rows = [
        make_sale(item_name=name, line_price=price) for name, price in prices.items()
    ]
    rows += [
        make_sale(item_name=n, line_price=p, category=JELLY)
        for n, p in zip("xyz", (70, 20, 10))
    ]
    expected = zip("abcdexyz", (0.69, 0.79, 0.89, 0.99, 1.0, 0.7, 0.9, 1.0), "AABBCABC")
    check("item_abc_classes", rows, "item_name cumulative_share abc_class", expected)


def test_month_matrix_normalizes_months_and_groups_invalid_as_other(check):
    months = ["5", "05", "12", "13", "0", "005", "５", None]
    rows = [
        make_sale(sale_month=month, item_count=2**n) for n, month in enumerate(months)
    ]
    columns = "units_01 units_05 units_12 units_other total_count"
    check("item_month_matrix", rows, columns, [(0, 3, 4, 248, 255)])


def test_peak_hours_wrap_past_midnight_and_break_ties_by_earliest_start(check):
    sales = [
        ("late", 23, 2),
        ("late", 1, 2),
        ("late", 12, 3),
        ("late", 12, -9),
        ("noon", 12, 1),
    ]
    rows = [
        make_sale(item_name=name, sale_hour=hour, item_count=n)
        for name, hour, n in sales
    ]
    expected = [("late", 23, 4, 4 / 7), ("noon", 10, 1, 1.0)]
    check(
        "item_peak_hours", rows, "item_name peak_start peak_count peak_share", expected
    )


def test_purchase_index_counts_all_receipts_per_location(check):
    rows = [
        make_sale(item_count=3),
        make_sale(item_count=-1),
        make_sale(store_location="far"),
    ]
    rows += [
        make_sale(receipt_id=2, category=RICE_BALL),
        make_sale(receipt_id=3, item_count="x"),
    ]
    rows += [make_sale(receipt_id=4, item_name=""), make_sale(receipt_id="")]
    columns = "store_location location_receipts item_receipts purchase_index"
    check(
        "item_purchase_index",
        rows,
        columns,
        [("駅前", 4, 1, 500.0), ("far", 1, 1, 1000.0)],
    )


def test_labels_preserve_unknown_age_codes(check):
    flags = [(1, 1), (2, 4), (2, "02"), (2, ""), (2, None), (3, 1)]
    rows = [make_sale(buyer_sex=sex, buyer_age=age) for sex, age in flags]
    expected = [
        ("男性", "1子供"),
        ("女性", "4実年"),
        ("女性", "02"),
        ("女性", ""),
        ("女性", None),
    ]
    check("labelled_buyer_sales", rows, "sex_label age_label", expected)


def test_top_items_are_limited_to_ten_with_tied_negative_revenue(check):
    rows = [make_sale(item_name=name, line_price=-5) for name in "abcdefghi🍮ｱ"]
    check(
        "top_items_by_segment", rows, "item_rank item_name", enumerate("abcdefghiｱ", 1)
    )


def test_preference_index_has_all_eight_segments(check):
    rows = [
        make_sale(item_name="a", item_count=3),
        make_sale(item_name="a", buyer_sex=2),
    ]
    rows += [
        make_sale(item_name="b", buyer_age=3, item_count=4),
        make_sale(item_name="a", item_count=-1),
    ]
    expected = [(3, 3 / 8, 2.0), (1, 1 / 8, 2.0), (0, 0.5, 0.0)] + [(0, 0.0, None)] * 5
    columns = "total_count category_share preference_index"
    check("segment_preference_index", rows, columns, expected, where="item_name = 'a'")


def test_tied_holiday_flags_resolve_to_workday(check):
    rows = [make_sale(0, is_holiday=flag) for flag in "10"] + [
        make_sale(1, is_holiday=f) for f in "110"
    ]
    rows += [make_sale(2, is_holiday="9", category="")]
    check(
        "holiday_uplift",
        rows,
        "holiday_mean workday_mean uplift",
        [(300.0, 100.0, 3.0)],
    )


def test_tied_makers_share_rank_and_missing_makers_are_unranked(check):
    prices = {"A": 20, "B": 20, "C": 10, "": 30, None: 20}
    rows = [
        make_sale("2024-03-31", maker=maker, line_price=price)
        for maker, price in prices.items()
    ]
    rows.append(make_sale("2024-04-01", maker="A", line_price=0))
    expected = [
        ("A", 0.2, 1),
        ("B", 0.2, 1),
        ("C", 0.1, 3),
        (None, 0.5, None),
        ("A", None, 1),
    ]
    check("maker_share", rows, "maker revenue_share maker_rank", expected)


def test_growth_is_null_when_baseline_month_is_missing_or_zero(check):
    prices = {
        "2023-01": 100,
        "2023-02": 0,
        "2023-03": 50,
        "2023-12": 200,
        "2024-01": 300,
    }
    rows = [
        make_sale(f"{month}-15", line_price=price) for month, price in prices.items()
    ]
    expected = [(total, None, None) for total in (100, 150, 350)]
    expected += [(100, -1.0, None), (300, 0.5, 2.0)]
    check(
        "monthly_category_growth",
        rows,
        "year_to_date month_growth year_growth",
        expected,
    )


def test_spike_requires_more_than_three_standard_deviations(check):
    rows = [
        make_sale(n, category=name, item_count=20)
        for name in "ab"
        for n in range(0, 28, 2)
    ]
    rows += [
        make_sale(28, category="a", item_count=40),
        make_sale(28, category="b", item_count=41),
    ]
    expected = [("a", day(28), 10.0, 10.0, False), ("b", day(28), 10.0, 10.0, True)]
    columns = "category sale_date baseline_mean baseline_sd is_spike"
    check(
        "daily_sales_spikes",
        rows,
        columns,
        expected,
        where="is_spike OR baseline_sd >= 0",
    )


def test_launch_curves_start_from_day_28_and_use_only_complete_weeks(check):
    sales = [
        ("old", 0),
        ("early", 27),
        ("new", 28),
        ("new", 34),
        ("new", 35),
        ("next", 29),
    ]
    rows = [make_sale(day, jan_code=code) for code, day in [*sales, ("old", 41)]]
    expected = [("new", 1, 2, 1.0), ("new", 2, 3, 0.5), ("next", 1, 1, 1.0)]
    columns = "jan_code week_no cumulative_count first_week_ratio"
    check("item_launch_curves", rows, columns, expected)


def test_sales_gap_requires_seven_days_and_five_sales_days_in_prior_28(check):
    days_by_code = {
        "found": [0, 1, 2, 3, 27, 35],
        "six days": [0, 1, 2, 3, 27, 34],
        "four sales": [0, 1, 2, 3, 28, 28, 36],
    }
    rows = [
        make_sale(day, jan_code=code)
        for code, days in days_by_code.items()
        for day in days
    ]
    check("item_sales_gaps", rows, "*", [("found", day(27), day(35), 7, 5, 1.25)])


def test_markdowns_and_surcharges_are_not_netted(check):
    amounts = [(2, 150), (1, 150), (0, 7), (-1, -90), ("x", 5)]
    rows = [make_sale(item_count=units, line_price=amount) for units, amount in amounts]
    expected = [
        (PUDDING, "プリンA", Decimal(300), Decimal(50), Decimal(57), 1, 90, 217)
    ]
    check("discounts_and_returns", rows, "*", expected)


def test_price_history_breaks_ties_by_lower_price_and_allows_recurring_prices(check):
    prices = [(0, 100), (5, "0100"), (6, 100), (6, 90), (7, 90), (7, 100), (7, 100)]
    rows = [make_sale(day, unit_price=price) for day, price in prices]
    expected = [
        (day(0), day(6), 100, 2),
        (day(6), day(7), 90, 1),
        (day(7), None, 100, 1),
    ]
    check("price_history", rows, "valid_from valid_to unit_price days_seen", expected)


def test_elasticity_uses_weeks_starting_monday_and_per_barcode_intercepts(check):
    sales = [("a", 0, 100, 1), ("a", 6, 150, 3), ("a", 7, 200, 1)]
    sales += [
        ("b", 0, 10, 400),
        ("b", 7, 20, 100),
        ("flat", 0, 5, 1),
        ("flat", 7, 5, 9),
    ]
    rows = [
        make_sale(n, jan_code=code, unit_price=p, item_count=units)
        for code, n, p, units in sales
    ]
    check("price_elasticity", rows, "*", [(PUDDING, 2, 4, -2.0)])


def test_restatement_uses_only_the_latest_resend(check):
    sent_at = datetime(2025, 1, 1)
    resends = [
        (1, sent_at, "moved", [line(line_price="999")]),
        (2, sent_at, "moved", [line(line_price="80"), "short"]),
        (3, sent_at, "void", []),
        (4, sent_at, "lost", None),
    ]
    rows = [make_sale(receipt_id=name) for name in ("moved", "void", "lost", "other")]
    expected = [
        (PUDDING, MONDAY, 2, 0, -2, -200),
        (PUDDING, date(2024, 4, 1), 0, 1, 1, 80),
    ]
    check("resend_restatement", rows, "*", expected, receipt_resends=resends)


def test_basket_ignores_blanks_and_nulls_conflicting_values(check):
    rows = [
        make_sale(1, item_name="🍮", store_location="", buyer_age=None),
        make_sale(2, item_name="ｱ", buyer_sex=2, buyer_age="", line_price="x"),
        make_sale(0, item_name="", buyer_age=None, sale_hour=24),
    ]
    expected = [
        ("1001", datetime(2024, 1, 2), "駅前", None, None, 3, 2, 200, ["ｱ", "🍮"])
    ]
    check("receipt_baskets", rows, "*", expected)


def test_companion_categories_count_distinct_receipts(check):
    purchases = [
        (1, PUDDING),
        (1, PUDDING),
        (1, RICE_BALL),
        (1, RICE_BALL),
        (2, PUDDING),
    ]
    purchases += [(3, "tea"), (4, "tea"), (5, "")]
    rows = [
        make_sale(receipt_id=receipt, category=category)
        for receipt, category in purchases
    ]
    expected = [(PUDDING, "プリンA", RICE_BALL, 1, 0.5, 2.0)]
    check("dessert_companion_categories", rows, "*", expected)


def test_association_rule_requires_at_least_three_receipts_and_10_percent_confidence(
    check,
):
    rows = [
        make_sale(
            receipt_id=f"{name}{i}", category=category, buyer_sex="", buyer_age=""
        )
        for name, receipt_count, joint_count in (
            ("tenth", 30, 3),
            ("less", 31, 3),
            ("two", 3, 2),
        )
        for i in range(receipt_count)
        for category in ([name, PUDDING] if i < joint_count else [name])
    ]
    check("association_rules", rows, "*", [(["category=tenth"], PUDDING, 3, 0.1, 0.8)])


def test_barcode_audit_validates_length_and_check_digit(check):
    rows = [
        make_sale(jan_code="00000017", category=name)
        for name in (PUDDING, JELLY, JELLY, "")
    ]
    rows += [
        make_sale(jan_code=code)
        for code in ("0000000000017", "0000017", "00000018", "０００００017")
    ]
    expected = [
        ("00000017", 4, 1, 2, True, True, 2),
        ("0000000000017", 1, 1, 1, True, False, 0),
    ]
    expected += [(row["jan_code"], 1, 1, 1, False, False, 0) for row in rows[5:]]
    catalog = [("00000017", "listed", "M", "101", PUDDING, 100)]
    check("barcode_audit", rows, "*", expected, product_catalog=catalog)


def test_field_profile_breaks_ties_by_byte_order_and_measures_length_in_code_points(
    check,
):
    rows = [make_sale(item_name=name, maker="") for name in ("🍮🍮", "ｱ", "", "", None)]
    expected = [("item_name", 1, 2, 2, 2, "ｱ", 1), ("maker", 0, 5, 0, None, None, 0)]
    check(
        "field_profile",
        rows,
        "*",
        expected,
        where="field_name IN ('item_name', 'maker')",
    )


def test_quality_summary_counts_every_issue_on_a_line(check):
    lines = [line(category="", item_name=""), line(item_name="", item_count="") + ",x"]
    lines += [
        line() + ",,",
        line(item_name=" a "),
        line(item_name="a\tb"),
        line(item_name="a\tb"),
    ]
    check("file_quality_summary", lines, "*", [("a.csv", 6, 1, 1, 1, 2, 1, 1)])


def test_invalid_number_fails_only_affected_report_slices(check):
    lines = [
        line(item_count="x"),
        line(buyer_sex="2"),
        line(buyer_sex="0", item_count="x"),
        "",
    ]
    expected = [("1", 1, 1, 1, False, False), ("2", 1, 1, 0, False, True)]
    columns = "buyer_flag short_lines selected_lines bad_number_lines passes passes_after_cleaning"
    sex_report_filter = f"report_name = 'sex' AND category = '{PUDDING}'"
    check("strict_report_check", lines, columns, expected, where=sex_report_filter)


def test_line_missing_both_flags_is_counted_as_unflagged_once(check):
    flags = [("1", "2", "1"), ("0", "2", "10"), ("1", "02", "100"), ("", "", "1000")]
    lines = [
        line(buyer_sex=sex, buyer_age=age, line_price=price)
        for sex, age, price in flags
    ]
    expected = [(PUDDING, "プリンA", 3, 1111, 1010, 1100, 1)]
    check("report_reconciliation", [*lines, line(item_name="flagged")], "*", expected)


def test_receipt_conflicts_ignore_blanks_and_formatting_differences(check):
    rows = [make_sale(), make_sale(sale_month=1, buyer_sex="", weekday=None)]
    rows += [
        make_sale(receipt_id=2),
        make_sale(receipt_id=2, sale_second=1, buyer_age=3),
    ]
    rows += [
        make_sale(6, receipt_id=3, weekday=7),
        make_sale(6, receipt_id=4, weekday=1),
    ]
    expected = [("2", 2, ["sold_at", "buyer_age"]), ("4", 1, ["weekday"])]
    check("receipt_conflicts", rows, "*", expected)


def test_receipt_number_gaps_distinguish_malformed_from_unsent(check):
    def make_receipt_line(number: int, **overrides: str) -> str:
        return line(receipt_id=f"{number:012}", **overrides)

    lines = [make_receipt_line(n, category="") for n in (1, 3, 5, 5)] + [
        line(receipt_id="7"),
        make_receipt_line(2),
    ]
    lines += [
        make_receipt_line(3),
        make_receipt_line(3, sale_hour="9"),
        make_receipt_line(10**11, sale_hour="24"),
    ]
    expected = [(4, 10**11 - 1, 10**11 - 4, 1, datetime(2024, 4, 1, 9, 15), None)]
    check("missing_receipts", lines, "*", expected)


def test_chi_square_tests_require_five_rows_per_level(check):
    by_sex = {"a": "1111111122", "b": "111222222", "c": "2"}
    by_hour = {"d": "111111111122223", "e": "122223333333333"}
    by_age = {"f": "1234" * 4 + "1111", "g": "1234" * 4 + "4444"}
    rows = [
        make_sale(item_name=name, category=category, **{field: level})
        for category, field, levels_by_item in (
            (PUDDING, "buyer_sex", by_sex),
            (JELLY, "sale_hour", by_hour),
            ("チルドムース", "buyer_age", by_age),
        )
        for name, levels in levels_by_item.items()
        for level in levels
    ]
    p_sex = math.erfc(math.sqrt(250 / 99))
    p_age = math.erfc(math.sqrt(4 / 3)) + math.sqrt(16 / 3 / math.pi) * math.exp(-4 / 3)
    p_hour = math.exp(-81 / 11)
    expected = [("a", 1, 500 / 99, p_sex, p_sex * 5 / 3)]
    expected += [(name, 2, 162 / 11, p_hour, p_hour * 5 / 2) for name in by_hour]
    expected += [(name, 3, 8 / 3, p_age, p_age) for name in by_age]
    check(
        "item_difference_tests",
        rows,
        "item_name degrees chi_square p_value q_value",
        expected,
    )


def test_q_values_propagate_across_ranges(spark):
    p_values = [0.001, 0.03, 0.031, 0.032, 0.033, 0.9]
    p_values_df = spark.createDataFrame(zip(p_values), "p_value double")
    expected = zip(p_values, [0.006, *[0.033 * 6 / 5] * 4, 0.9])
    assert_same_rows(with_q_values(p_values_df, range_rows=2).collect(), expected)
