"""End-to-end pipeline tests on synthetic documents, with `grox` as a placeholder toxic word."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, write_corpus
from tillroll.llm.tables import corpus_table
from tillroll.scratch import materialize


def test_each_stage_applies_expected_changes_and_preserves_schema(spark, tmp_path):
    benchmark_text = generate_text(-500, 20)
    texts = {n: generate_text(n, 60) + " grox" * (n % 4 == 0) for n in range(120)}
    texts |= {n: f"Subscribe now\n{generate_text(n, 60)}" for n in range(200, 210)}
    texts |= {300: texts[1], 301: f"{texts[2]} more", 302: generate_text(200, 60)}
    texts |= {
        400: f"{generate_text(400, 60)} {benchmark_text}",
        401: f"{generate_text(401, 900)}. {benchmark_text}",
        402: None,
    }
    corpus_dir = write_corpus(
        tmp_path,
        clashing=True,
        documents=[
            (n, text, "xx", "site", text and len(text)) for n, text in texts.items()
        ],
        labels=[(n, 1, int(n % 4 == 0)) for n in range(100)],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = corpus_table(spark, corpus_dir, "documents")
    schema, stage_changes = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == schema and all(
            set(row[5:]) == {"mine"} for row in rows
        )
        assert all(row.n_chars == (row.text and len(row.text)) for row in rows)
        new_texts = {row.doc_id: row.text for row in rows}
        stage_changes.append(
            (
                texts.keys() - new_texts.keys(),
                {n for n in new_texts if new_texts[n] != texts[n]},
            )
        )
        texts = new_texts
    assert stage_changes == [
        (set(range(0, 120, 4)), set()),
        (set(), set(range(200, 210))),
        ({300, 301, 302}, set()),
        ({400}, {401}),
    ]
    encoded_rows = corpus_pipeline.encode(spark, docs_df, corpus_dir).collect()
    assert {row.doc_id for row in encoded_rows if row.round_trips} == texts.keys()


@pytest.mark.parametrize(
    ("tables", "ids"),
    [("empty_corpus", []), ("unkeyed_corpus", [1, 1, 2, None, None, None])],
)
def test_pipeline_handles_empty_tables_and_null_or_duplicate_ids(
    spark, request, tables, ids
):
    encoded_df = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert_same_rows(encoded_df.select("doc_id").collect(), zip(ids))
