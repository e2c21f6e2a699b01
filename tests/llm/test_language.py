"""Language identification tests using synthetic languages, each with its own syllable set."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    table,
)
from tillroll.llm import queries
from tillroll.llm.character_models import fit_character_models
from tillroll.llm.language import fit_language_identifier, identify_language
from tillroll.llm.tables import corpus_table

SYLLABLES = {"aa": "ka ta na ra ko", "bb": "sch ung ei ber ta", "cc": "жи ло ва не ст"}


def generate_language_text(syllables: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def kneser_ney_bits(train_texts: list[str], text: str, alphabet_size: int) -> float:
    """Compute cross-entropy in bits using the standard trigram Kneser-Ney model (discount 0.75)."""

    def get_trigrams(sample: str) -> list[str]:
        return [f"^ {sample} "[i : i + 3] for i in range(len(sample) + 1)]

    counts = {
        3: Counter(ngram for sample in train_texts for ngram in get_trigrams(sample))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def get_probability(ngram: str) -> float:
        if not ngram:
            return 1 / (alphabet_size + 1)
        context_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return get_probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (
            discounted_count + 0.75 * len(context_counts) * get_probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(get_probability(ngram)) for ngram in get_trigrams(text)])


def test_cross_entropies_match_kneser_ney_reference(spark):
    train_texts = {"aa": ["abab cab", "ba"], "bb": ["cc ac ca"]}
    rows = [(None, text, lang) for lang, texts in train_texts.items() for text in texts]
    models = fit_character_models(
        table(spark, "documents", rows), {"aa": 1, "bb": 1}, 3, 0.75, 999
    )
    bits, sizes = models.cross_entropies(pa.array(["1, AB...cab", "42", "cz"]))
    assert sizes.tolist() == [7, 0, 3]
    for i, text in ((0, "ab cab"), (2, "cz")):
        assert bits[i] == pytest.approx(
            [kneser_ney_bits(t, text, 4) for t in train_texts.values()]
        )


@pytest.mark.parametrize("max_grams", [150, 10_000])
def test_identifies_known_languages_and_rejects_unknown_languages(spark, max_grams):
    rows = [
        (None, generate_language_text(s, seed), lang)
        for lang, s in SYLLABLES.items()
        for seed in range(500)
    ]
    rows += [(None, "unlabelled", None), (None, None, "dd"), (None, "123", "ee")]
    docs = table(spark, "documents", rows)
    identifier = fit_language_identifier(
        docs, max_grams=max_grams, false_rejection_rate=0.05
    )
    assert identifier.models.languages == tuple(SYLLABLES)

    known_texts = [
        generate_language_text(s, seed)
        for s in SYLLABLES.values()
        for seed in range(1000, 1100)
    ]
    texts = [
        *known_texts,
        generate_language_text("qu xo wy ka zz", 0),
        None,
        "",
        "12 🍮 ½",
    ]
    predictions_df = identify_language(make_documents_df(spark, texts), identifier)
    *predictions, unknown, null, empty, symbols = collect_by_doc_id(
        predictions_df, "lang_pred", "score", "rejected"
    )
    assert [label for label, _, _ in predictions] == [
        lang for lang in SYLLABLES for _ in range(100)
    ]
    assert min(score for _, score, _ in predictions) > 0.9
    assert np.mean([rejected for _, _, rejected in predictions]) < 0.1
    assert unknown[0] in SYLLABLES and unknown[2]
    assert null == empty == symbols == ("und", 0.0, True)


@pytest.mark.parametrize("max_grams", [1, 40])
def test_broadcast_limit_does_not_affect_results(spark, max_grams):
    syllables = SYLLABLES | {"dd": " ".join(map(chr, range(0x4E00, 0x4F00)))}
    rows = [
        (None, generate_language_text(s, seed), lang)
        for lang, s in syllables.items()
        for seed in range(60)
    ]
    texts = [
        generate_language_text(s, 1000) for s in syllables.values()
    ] * 2 + EDGE_CASE_TEXTS
    docs = make_documents_df(spark, texts).withColumns(
        dict.fromkeys(["row", "block", "a.b"], lit(1))
    )
    baseline, limited = (
        fit_language_identifier(
            table(spark, "documents", rows), max_grams=limit, false_rejection_rate=0.5
        )
        for limit in (10**9, max_grams)
    )
    assert len(limited.models.grams.values) <= max_grams
    assert (limited.sharpness, *limited.limits) == (
        baseline.sharpness,
        *baseline.limits,
    )
    actual_df = identify_language(docs, limited)
    expected_df = identify_language(docs, baseline)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_fits_on_one_text_per_language_and_breaks_ties_alphabetically(spark):
    docs = table(spark, "documents", [(0, "same", "zz"), (1, "same", "yy")])
    predictions_df = identify_language(docs, fit_language_identifier(docs))
    assert (
        collect_by_doc_id(predictions_df, "lang_pred", "score", "rejected")
        == [("yy", 0.5, False)] * 2
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some words"])
    assert collect_by_doc_id(
        identify_language(docs, fit_language_identifier(docs)), "lang_pred"
    ) == ["und"]


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.language_id(spark, data_dir).filter("held_out")
    rows = predictions_df.join(
        corpus_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 300 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
