"""Compare approximate query results with exact values."""

import math

import pytest

from tests.brute_force import select
from tests.compare import assert_same_rows
from tillroll.sketches import queries
from tillroll.sketches.sampling import sample_receipts, sampled_category_sales
from tillroll.sources.tables import receipt_rows

RECEIPT_TOTALS = """
    SELECT category, sum(units)::DOUBLE AS units, sum(amount)::DOUBLE AS amount FROM records
    WHERE is_dessert AND receipt_id <> '' AND units IS NOT NULL AND amount IS NOT NULL
    GROUP BY category, receipt_id"""


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that nearly all (estimate, exact) pairs agree within 5%, and all within 15%."""
    assert all(
        1 <= approx and abs(approx - exact) <= max(0.15 * exact, 5)
        for approx, exact in pairs
    )
    num_close = sum(
        abs(approx - exact) <= max(0.05 * exact, 2) for approx, exact in pairs
    )
    assert num_close >= 0.99 * len(pairs) > 0


def test_receipts_per_item(spark, folder):
    rows = select(
        folder,
        """SELECT category, item_name, grouping(sale_month) = 1, sale_month,
               count(DISTINCT receipt_id)
           FROM records WHERE category <> '' AND item_name <> '' AND receipt_id <> ''
           GROUP BY category, item_name, ROLLUP (sale_month)""",
    )
    exact = {row[:4]: row[4] for row in rows}
    estimates = queries.approx_receipts_per_item(spark, folder).collect()
    assert_same_rows([row[:4] for row in estimates], exact)
    assert_close_counts([(row.approx_receipts, exact[row[:4]]) for row in estimates])


def test_rolling_assortment(spark, folder):
    rows = select(
        folder,
        """WITH sold AS (
               SELECT category, sale_date, jan_code FROM records
               WHERE category <> '' AND jan_code <> '' AND sale_date IS NOT NULL)
           SELECT category, day, n, count(DISTINCT jan_code) FILTER (day - sale_date < 7),
               count(DISTINCT jan_code)
           FROM (SELECT category, sale_date AS day, count(*) AS n FROM sold GROUP BY ALL)
           JOIN (SELECT DISTINCT * FROM sold) USING (category)
           WHERE day - sale_date BETWEEN 0 AND 27
           GROUP BY category, day, n""",
    )
    exact = {row[:3]: row[3:] for row in rows}
    estimates = queries.approx_rolling_assortment(spark, folder).collect()
    assert_same_rows([row[:3] for row in estimates], exact)
    assert_close_counts(
        [pair for row in estimates for pair in zip(row[3:], exact[row[:3]])]
    )


def test_basket_value_quantiles(spark, folder):
    rows = select(
        folder,
        """SELECT store_location, buyer_age, list(spend ORDER BY spend)
           FROM (
               SELECT store_location, buyer_age, sum(amount) AS spend FROM records
               WHERE receipt_id <> '' AND amount IS NOT NULL
               GROUP BY store_location, buyer_age, receipt_id)
           GROUP BY ALL""",
    )
    exact = {row[:2]: row[2] for row in rows}
    estimates = queries.approx_basket_value_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in exact.items()]
    )
    for row in estimates:
        values = exact[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.002) * len(values))]
            )


def test_frequent_items(spark, folder):
    exact = select(
        folder,
        """SELECT store_location, item_name,
               sum(count(*)) OVER (PARTITION BY store_location), count(*)
           FROM records WHERE store_location <> '' AND item_name <> ''
           GROUP BY store_location, item_name""",
    )
    rows = queries.approx_frequent_items(spark, folder).collect()
    estimates = {row[:3]: row.approx_rows for row in rows}
    assert len(estimates) == len(rows) and estimates.keys() <= {
        row[:3] for row in exact
    }
    for location, name, total, count in exact:
        if (location, name, total) in estimates:
            assert count >= 0.004 * total
            assert abs(estimates[location, name, total] - count) <= total / 1000
        else:
            assert count < 0.005 * total


def test_sampled_sales_are_within_four_standard_errors(spark, large_data_dir):
    exact = select(
        large_data_dir,
        f"""SELECT category, sum(units), 3 * sqrt(sum(units * units)),
                sum(amount), 3 * sqrt(sum(amount * amount))
            FROM ({RECEIPT_TOTALS}) GROUP BY category ORDER BY category""",
    )
    estimates = sorted(queries.sampled_category_sales(spark, large_data_dir).collect())
    for row, (category, units, units_stderr, amount, amount_stderr) in zip(
        estimates, exact, strict=True
    ):
        assert row.category == category
        assert abs(row.est_count - units) <= 4 * units_stderr
        assert abs(row.est_price - amount) <= 4 * amount_stderr


def test_full_sample_is_exact_and_empty_sample_returns_zeros(
    spark, awkward_dir, tmp_path
):
    exact = select(
        awkward_dir,
        f"""SELECT category, count(*), sum(units)::BIGINT, sum(amount)::BIGINT
            FROM ({RECEIPT_TOTALS}) GROUP BY category""",
    )
    records = receipt_rows(spark, awkward_dir)
    assert_same_rows(
        sampled_category_sales(records, str(tmp_path), rate=1).collect(), exact
    )
    empty_sample_sales = sampled_category_sales(records, str(tmp_path), rate=1e-9)
    assert_same_rows(empty_sample_sales.collect(), [(row[0], 0, 0, 0) for row in exact])


def test_sampling_keeps_whole_receipts_and_is_deterministic_per_seed(spark, data_dir):
    def count_by_receipt(df):
        return dict(df.groupBy("receipt_id").count().collect())

    records = receipt_rows(spark, data_dir)
    population = count_by_receipt(records)
    sample = count_by_receipt(sample_receipts(records, 0.1, seed=1))
    assert sample.items() <= population.items()
    assert len(sample) == pytest.approx(len(population) / 10, rel=0.12)
    assert (
        count_by_receipt(sample_receipts(records.repartition(7), 0.1, seed=1)) == sample
    )
    other_sample = count_by_receipt(sample_receipts(records, 0.1, seed=2))
    assert len(sample.keys() & other_sample.keys()) < len(sample) / 5
