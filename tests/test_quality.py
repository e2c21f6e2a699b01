"""Tests for the data quality checks, covering edge cases missing from the fixture tables."""

import itertools
import random
from datetime import date
from fractions import Fraction

import pytest

from tests import brute_force
from tests.builders import PUDDING, line, record, make_records_df
from tests.compare import assert_same_rows
from tillroll import FIELDS
from tillroll.quality import queries
from tillroll.quality.deliveries import late_delivered_sales, overlapping_files
from tillroll.quality.names import product_identity_groups
from tillroll.quality.reports import item_sales_without_redeliveries
from tillroll.sources.tables import TABLE_SCHEMAS


def archive(spark, lines_by_file: dict):
    rows = [
        (name, *entry)
        for name, lines in lines_by_file.items()
        for entry in enumerate(lines)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["receipt_text"])


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_similar_item_names_matches_brute_force(spark, request, tables):
    data_path = request.getfixturevalue(tables)
    categories = brute_force.select(
        data_path,
        """SELECT category, list(DISTINCT clean_name) FROM records
           WHERE category <> '' AND item_name <> '' GROUP BY category""",
    )
    expected = []
    for category, names in categories:
        bigrams = {
            name: tokens
            for name in sorted(names)
            if (tokens := brute_force.name_bigrams(name))
        }
        for a, b in itertools.combinations(bigrams, 2):
            if (similarity := brute_force.jaccard(bigrams[a], bigrams[b])) >= Fraction(
                4, 5
            ):
                expected.append((category, a, b, float(similarity)))
    assert expected
    assert_same_rows(queries.similar_item_names(spark, data_path).collect(), expected)


def test_overlapping_files_handles_threshold_boundary_and_shared_header(spark):
    rng = random.Random(4)
    pool = [line(receipt_id=str(i)) for i in range(30)]
    lines_by_file = {
        f"{i:02}.csv": {",".join(FIELDS), *rng.sample(pool, rng.randrange(14))}
        for i in range(40)
    }
    expected = [
        (a, b, len(lines_a), len(lines_b), len(lines_a & lines_b), lines_a == lines_b)
        for (a, lines_a), (b, lines_b) in itertools.combinations(
            lines_by_file.items(), 2
        )
        if 2 * len(lines_a & lines_b) >= min(len(lines_a), len(lines_b))
    ]
    assert_same_rows(
        overlapping_files(archive(spark, lines_by_file)).collect(), expected
    )


def test_deduplicates_redeliveries_but_keeps_duplicates_within_a_file(spark):
    lines_by_file = {
        "a.csv": [line(), line()],
        "again.csv": [line(), line()],
        "cut.csv": [line()],
    }
    result = item_sales_without_redeliveries(archive(spark, lines_by_file))
    assert result.collect() == [(PUDDING, "プリンA", 2, 200, 3, 300)]


def test_late_sales_are_reported_only_for_files_with_a_dominant_month(spark):
    december = line(sale_year="2023", sale_month="12")
    april = line()
    may = line(sale_month="5")
    lines_by_file = {
        "april.csv": [december, may, line(sale_month="13"), "short", *[april] * 3],
        "backfill.csv": [december, april],
    }
    result = late_delivered_sales(archive(spark, lines_by_file))
    assert result.collect() == [("april.csv", date(2023, 12, 1), 4, 1, 100)]


def test_products_are_grouped_transitively_across_renames(spark):
    rename_chain = [
        record(jan_code=f"{code:03}", item_name=f"name{spacing}{code + step}")
        for code in range(60)
        for step, spacing in ((0, " "), (1, "\u3000\t"))
    ]
    blank_name_rows = [
        record(jan_code=code, item_name=name)
        for code in "xy"
        for name in ("", "\t", None)
    ]
    assert_same_rows(
        product_identity_groups(
            make_records_df(spark, rename_chain + blank_name_rows)
        ).collect(),
        [(f"{code:03}", "000", 60, 12_000) for code in range(60)]
        + [(code, code, 1, 300) for code in "xy"],
    )
