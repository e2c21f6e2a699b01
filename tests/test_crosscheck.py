"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from tillroll.catalog import QUERIES
from tillroll.crosscheck import crosscheck_names, crosscheck_sql

PACKAGE_BY_QUERY = {
    name: package
    for package in ("plans", "quality", "analytics", "baskets", "streaming")
    for name in crosscheck_names(package)
}


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, input_dir),
        crosscheck_sql(PACKAGE_BY_QUERY[name], name),
        input_dir,
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in PACKAGE_BY_QUERY]
)
def test_query_without_reference_sql_is_empty_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
