"""Sales analytics tests on small synthetic datasets with results that can be verified by hand."""

from datetime import date

import numpy as np
import pandas as pd

from tests.brute_force import select
from tests.builders import JELLY, PUDDING, time_fields, record, make_records_df
from tests.compare import assert_same_rows
from tillroll.analytics import queries
from tillroll.analytics.cube import category_sales_cube
from tillroll.analytics.prices import offer_uplift
from tillroll.analytics.revenue import category_price_index, yearly_revenue_bridge
from tillroll.analytics.traffic import weekly_traffic


def make_sale(jan_code: str, day: str, price: int, units: int = 1) -> dict:
    amounts = {"unit_price": price, "item_count": units, "line_price": price * units}
    return record(
        jan_code=jan_code,
        **time_fields(day),
        **{name: str(n) for name, n in amounts.items()},
    )


def test_cube_counts_distinct_receipts_per_cell(spark):
    same_sex_rows = [
        record(receipt_id="1", category=name) for name in (PUDDING, PUDDING, JELLY)
    ]
    mixed_sex_rows = [record(receipt_id="2", buyer_sex=sex) for sex in ("1", "2", None)]
    cube_df = category_sales_cube(
        make_records_df(spark, [*same_sex_rows, *mixed_sex_rows, record(receipt_id="")])
    )
    cells_df = cube_df.where("rolled_up IN (7, 13, 15)")
    assert_same_rows(
        cells_df.select(
            "rolled_up", "category", "buyer_sex", "receipt_count"
        ).collect(),
        [
            (7, PUDDING, None, 2),
            (7, JELLY, None, 1),
            (13, None, "1", 2),
            (13, None, "2", 1),
            (13, None, None, 1),
            (15, None, None, 2),
        ],
    )


def test_offer_uplift_ignores_small_permanent_and_outlier_discounts(spark):
    prices = {
        "offer": [100] * 4 + [95] * 3 + [100],
        "slight": [100] * 4 + [96] * 3 + [100],
        "for good": [100] * 4 + [80] * 4,
        "mistyped": [100] * 4 + [10] + [100] * 3,
    }
    rows = [
        make_sale(jan_code, f"2024-04-{day:02}", price, units=2 if price == 100 else 6)
        for jan_code, daily_prices in prices.items()
        for day, price in enumerate(daily_prices, start=1)
    ]
    actual = offer_uplift(make_records_df(spark, rows)).collect()
    assert actual == [("offer", date(2024, 4, 5), 3, 100, 95, 2.0, 6.0, 3.0)]


def test_price_index_uses_items_matched_across_consecutive_months(spark):
    rows = [
        *[make_sale("a", "2024-01-05", 100), make_sale("typo", "2024-01-05", 100)],
        *[make_sale("a", "2024-02-05", 110), make_sale("typo", "2024-02-05", 1)],
        *[
            make_sale("dear novelty", "2024-02-05", 900),
            make_sale("a", "2024-04-05", 200),
        ],
    ]
    assert_same_rows(
        category_price_index(make_records_df(spark, rows)).drop("category").collect(),
        [
            (date(2024, 1, 1), 0, None, 100.0),
            (date(2024, 2, 1), 1, 0.1, 110.0),
            (date(2024, 4, 1), 0, None, 110.0),
        ],
    )


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    prior_year = [
        make_sale("kept", "2023-06-01", 100, units=10),
        make_sale("gone", "2023-06-01", 70),
    ]
    current_year = [
        make_sale("kept", "2024-06-01", 110, units=12),
        make_sale("new", "2024-06-01", 50),
    ]
    bridge_df = yearly_revenue_bridge(make_records_df(spark, prior_year + current_year))
    assert bridge_df.collect() == [(PUDDING, 2024, 1070, 50, 70, 200.0, 120.0, 1370)]


def test_hours_without_receipts_lower_average_traffic(spark):
    times = [
        ("1", "2024-04-01 08:59"),
        ("1", "2024-04-01 09:00"),
        ("2", "2024-04-08 12:00"),
    ]
    rows = [
        record(receipt_id=receipt_id, **time_fields(timestamp))
        for receipt_id, timestamp in times
    ]
    assert_same_rows(
        weekly_traffic(make_records_df(spark, rows)).drop("store_location").collect(),
        [(1, 8, 1, 0.5, 200.0), (1, 12, 1, 0.5, 100.0)],
    )


def test_item_difference_tests_match_reference_chi_square(spark, data_dir):
    sales = select(
        data_dir,
        """SELECT category, item_name, buyer_age FROM records
           WHERE is_dessert AND item_name <> '' AND units > 0
               AND buyer_age IN ('1', '2', '3', '4')""",
    )
    expected = []
    for category, rows in pd.DataFrame(sales).groupby(0):
        counts = pd.crosstab(rows[1], rows[2])
        for name, item_counts in counts.iterrows():
            observed = np.array([item_counts, counts.sum() - item_counts])
            if observed.sum(axis=1).min() >= 5 * len(item_counts) > 5:
                expected_freq = (
                    np.outer(observed.sum(axis=1), observed.sum(axis=0))
                    / observed.sum()
                )
                statistic = float(
                    ((observed - expected_freq) ** 2 / expected_freq).sum()
                )
                expected.append(
                    (
                        category,
                        name,
                        int(item_counts.sum()),
                        len(item_counts) - 1,
                        statistic,
                    )
                )
    result_df = queries.item_difference_tests(spark, data_dir).where(
        "breakdown = 'age'"
    )
    assert len(expected) > 20
    assert_same_rows(
        result_df.drop("breakdown", "p_value", "q_value").collect(), expected
    )
