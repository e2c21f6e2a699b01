"""Test every corpus query on edge-case tables, and against reference SQL where possible."""

import duckdb
import pytest

from tests.compare import SPARK_TYPES, assert_same_rows
from tests.llm.corpora import SCHEMAS
from tillroll.llm import queries
from tillroll.llm.__main__ import QUERIES, main
from tillroll.llm.crosscheck import corpus_sql

SQL_NAME_BY_QUERY = {
    queries.quality_rules: "text_statistics",
    queries.license_scan: "license_phrases",
    queries.warc_round_trip: "archived_payloads",
    queries.benchmark_contamination: "benchmark_overlap",
    queries.jaccard_join: "jaccard_components",
    queries.line_dedup: "texts_without_boilerplate",
}


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY)
@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, tables, query):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        expected = conn.sql(corpus_sql(SQL_NAME_BY_QUERY[query]))
        result_df = query(spark, corpus_dir).select(expected.columns)
        assert [dtype for _, dtype in result_df.dtypes] == [
            SPARK_TYPES[str(t)] for t in expected.types
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_preserves_rows_with_null_or_duplicate_ids(spark, unkeyed_corpus, query):
    ids = [row[:1] for row in query(spark, unkeyed_corpus).collect()]
    assert_same_rows(ids, [(1,)] * 3 + [(None,)] * 3 + [(2,), (3,)])


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.license_scan, queries.line_dedup]
)
def test_query_plan_has_no_python_udfs_or_hash_shuffles(
    spark, odd_corpus, capsys, query
):
    query(spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert not [
        node for node in ("Python", "Arrow", "RDD", "hashpartitioning") if node in plan
    ]


def test_cli_writes_result_to_parquet(spark, unkeyed_corpus, tmp_path):
    main(["benchmark_contamination", unkeyed_corpus, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).filter("contaminated").count() == 1
