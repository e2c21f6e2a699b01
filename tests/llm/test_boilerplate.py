import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import collect_by_doc_id, table
from tillroll.llm.boilerplate import drop_boilerplate, url_host


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_drops_only_lines_above_max_ratio_per_host(spark, broadcast_bytes):
    pages = [
        ("a", "menu\n\nfirst\nhalf\n menu\r", "\nfirst\nhalf"),
        ("a", "menu\n\nhalf\nhalf\nhalf", "\nhalf\nhalf\nhalf"),
        ("a", "menu\n", ""),
        ("a", None, None),
        ("b", "menu", "menu"),
        (None, "first", ""),
        (None, "first\nmenu", "menu"),
        (None, "", ""),
    ]
    rows = [(doc_id, text, None, host) for doc_id, (host, text, _) in enumerate(pages)]
    docs = table(spark, "documents", rows)
    cleaned_df = drop_boilerplate(
        docs, max_ratio=0.5, min_pages=2, broadcast_bytes=broadcast_bytes
    )
    assert collect_by_doc_id(cleaned_df, "text") == [
        expected for _, _, expected in pages
    ]
    assert collect_by_doc_id(cleaned_df, "n_dropped_lines") == [2, 1, 1, 0, 0, 1, 1, 0]


def test_small_host_drops_line_on_three_pages_but_keeps_duplicate_page(spark):
    texts = ["menu\none", "menu\ntwo", "menu\nthree", "copied", "copied"]
    docs = table(
        spark, "documents", [(i, text, None, "a") for i, text in enumerate(texts)]
    )
    assert collect_by_doc_id(drop_boilerplate(docs), "text") == [
        "one",
        "two",
        "three",
        "copied",
        "copied",
    ]


def test_groups_by_host_parsed_from_url(spark):
    # Synthetic URLs.
    urls = [
        "http://A.example/1",
        "https://a.example:8080/2?x",
        "http://b.example/",
        "not a url",
    ]
    docs = table(
        spark, "documents", [(i, f"menu\n{i}", None, url) for i, url in enumerate(urls)]
    )
    cleaned_df = drop_boilerplate(docs, url_host(col("source")), min_pages=2)
    assert collect_by_doc_id(cleaned_df, "text") == ["0", "1", "menu\n2", "menu\n3"]
