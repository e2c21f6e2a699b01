import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text, table
from tillroll.llm.decision_list import Condition, Rule, learn_rules
from tillroll.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_text_statistics,
)
from tillroll.llm.tables import corpus_table, is_in_fold, sample_labelled_docs


def test_text_statistics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c A b c": (6, 6, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "<🍮> #\n \n \nx\nx\nx \nx": (6, 8, 3, 2, 4),
    }
    stats_df = with_text_statistics(make_documents_df(spark, expected))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collect_by_doc_id(stats_df, *columns) == list(expected.values())


def test_base_rules_at_boundary_values(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(1, 50) + " x" * 50,
        generate_text(1, 50) + " x" * 51,
    ]
    result_df = apply_quality_rules(make_documents_df(spark, texts), [])
    assert collect_by_doc_id(result_df, "kept") == [False, True, True, False]


def test_reports_first_matching_rule(spark):
    is_long = Condition("n_words", True, 60)
    has_symbols = Condition("symbols_per_word", True, 0)
    texts = [generate_text(1, 60), generate_text(1, 61), generate_text(1, 61) + "#"]
    result_df = apply_quality_rules(
        make_documents_df(spark, texts),
        [Rule((is_long, has_symbols)), Rule((is_long,))],
    )
    assert collect_by_doc_id(result_df, "kept", "rule") == [
        (True, None),
        (False, "n_words > 60"),
        (False, "n_words > 60 and symbols_per_word > 0"),
    ]


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    statistics = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (statistics["a"] > 0.6) & (statistics["b"] <= 0.3) | (
        statistics["c"] > 0.9
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(4000) < 0.02), 0.8, 10)
    rule_features = [
        {condition.statistic for condition in rule.conditions} for rule in rules
    ]
    assert {"a", "b"} in rule_features and {"c"} in rule_features and len(rules) <= 4
    assert (
        np.any([rule.holds(statistics) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_learns_no_rules_from_noise_constant_feature_or_single_class():
    rng = np.random.default_rng(0)
    random_labels = rng.random(600) < 0.2
    assert learn_rules({"a": rng.random(600)}, random_labels, 0.8, 5) == ()
    assert learn_rules({"a": np.ones(600)}, random_labels, 0.8, 5) == ()
    assert learn_rules({"a": rng.random(600)}, np.ones(600, bool), 0.8, 5) == ()


def test_rules_generalize_to_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter(~is_in_fold(4, 0)))
    held_out_df = apply_quality_rules(
        docs_df.join(labels_df.filter(is_in_fold(4, 0)), "doc_id"), rules
    )
    predictions = (
        held_out_df.filter(~col("base_failed")).select("kept", "quality").collect()
    )
    assert sum(quality == 0 for _, quality in predictions) >= 5
    assert sum(predicted != quality for predicted, quality in predictions) <= 1


def test_sample_respects_limit_and_skips_conflicting_or_invalid_labels(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d"), (5, "e")],
    )
    labels_df = table(
        spark, "labels", [(1, 1), (1, 1), (2, 0), (2, 1), (3, 1), (4, 7), (5, 0)]
    )
    assert collect_by_doc_id(
        sample_labelled_docs(docs_df, labels_df, "quality", 9), "text"
    ) == ["a", "e"]
    assert (
        sample_labelled_docs(
            docs_df.dropna(subset="text"), labels_df, "quality", 1
        ).count()
        == 1
    )
