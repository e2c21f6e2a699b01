"""Toxicity classifier tests, using invented words as placeholders for insults and groups."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    table,
)
from tillroll.llm import queries
from tillroll.llm.factorization import FactorizationMachine
from tillroll.llm.tables import corpus_table
from tillroll.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Each word is equally frequent in toxic and non-toxic texts, so no additive model can learn this.
TOXIC_PAIRS = {("grox", "zorbs"), ("blarg", "quins")}
PAIRS = [
    (insult, group) for insult in ("grox", "blarg") for group in ("zorbs", "quins")
]


@pytest.fixture(scope="module")
def model(spark):
    pairs = random.Random(0).choices(PAIRS, k=600)
    texts = [
        f"{a} {generate_text(seed, 12, vocabulary=90)} {b}"
        for seed, (a, b) in enumerate(pairs)
    ]
    labels = [
        (doc_id, None, int(pair in TOXIC_PAIRS)) for doc_id, pair in enumerate(pairs)
    ]
    return fit_toxicity(make_documents_df(spark, texts), table(spark, "labels", labels))


def test_factorization_machine_adds_pairwise_interaction_terms():
    factors = np.array([[1.0, 2.0], [0.5, -1.0], [3.0, 0.0]])
    fm = FactorizationMachine(np.array([0.25]), np.array([1.0, -2.0, 0.5]), factors)
    probs = fm.probability(np.array([[0, 0, 0], [1, 0, 0], [1, 1, 1]]))
    assert np.log(probs / (1 - probs)) == pytest.approx(
        [0.25, 1.25, -0.25 - 1.5 + 3 + 1.5]
    )


def test_learns_word_pairs_when_single_words_are_uninformative(spark, model):
    texts = [f"{a.upper()}! {'ipsum ' * 50_000} «{b}»" for a, b in PAIRS]
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    assert collect_by_doc_id(scored_df, "predicted") == [
        int(pair in TOXIC_PAIRS) for pair in PAIRS
    ]


def test_learns_rare_pair_among_many_more_frequent_words(spark):
    def generate_filler(seed: int) -> str:
        word_ids = random.Random(seed).sample(range(3000), 150)
        return " ".join(chr(0x4E00 + word_id) for word_id in word_ids)

    # Each filler word appears in 5% of the texts. Each pair word appears in 3%, and has the same
    # toxic label rate as the filler words (25%).
    examples = [(f"{a} {b}", int((a, b) in TOXIC_PAIRS)) for a, b in PAIRS] * 60
    examples += [(word, 0) for pair in sorted(TOXIC_PAIRS) for word in pair] * 120
    examples += [("snarf", 1)] * 1880 + [("", 0)] * 5400
    texts = [
        f"{words} {generate_filler(seed)}" for seed, (words, _) in enumerate(examples)
    ]
    labels = [(doc_id, None, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    fitted_model = fit_toxicity(
        make_documents_df(spark, texts), table(spark, "labels", labels)
    )
    test_texts = [
        f"{a} {generate_filler(10_000 + seed)} {b}"
        for seed, (a, b) in enumerate(PAIRS * 5)
    ]
    scored_df = score_toxicity(make_documents_df(spark, test_texts), fitted_model)
    assert collect_by_doc_id(scored_df, "predicted") == [
        int(pair in TOXIC_PAIRS) for pair in PAIRS * 5
    ]


def test_multiple_stem_variants_score_higher_than_single_prefix_match(spark):
    def make_text(doc_id: int) -> str:
        second_form = f"groxa{doc_id}s" if doc_id % 2 else ""
        return f"groxa{doc_id} {generate_text(doc_id, 12, vocabulary=90)} {second_form}"

    labels_df = table(
        spark, "labels", [(doc_id, None, doc_id % 2) for doc_id in range(300)]
    )
    fitted_model = fit_toxicity(
        make_documents_df(spark, [make_text(doc_id) for doc_id in range(300)]),
        labels_df,
    )
    test_texts = ["groxaé", "groxaé GROXAÉ «groxaé»", "groxaé groxaish"]
    assert collect_by_doc_id(
        score_toxicity(make_documents_df(spark, test_texts), fitted_model), "predicted"
    ) == [0, 0, 1]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_drop_toxic_preserves_non_toxic_rows_and_input_columns(spark, model):
    docs_df = make_documents_df(spark, ["grox zorbs", "grox quins"]).withColumn(
        "score", lit("mine")
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[1:]


def test_model_fitted_without_labels_drops_no_rows(spark):
    docs_df = make_documents_df(spark, ["grox zorbs"])
    assert (
        drop_toxic(docs_df, fit_toxicity(docs_df, table(spark, "labels", []))).count()
        == 1
    )


def test_recall_and_precision_on_held_out_documents(spark, large_data_dir):
    scored_df = queries.toxicity(spark, large_data_dir).filter("held_out")
    labelled_df = scored_df.join(
        corpus_table(spark, large_data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        labelled_df.select("predicted", "toxic").collect(), bool
    ).T
    assert predicted[toxic].mean() > 0.8 and toxic[predicted].mean() > 0.9
