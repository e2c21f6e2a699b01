import random
import textwrap

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text
from tillroll.llm.license_templates import TEMPLATES
from tillroll.llm.licenses import match_templates, scan_licenses

NOTICES = dict(TEMPLATES)


def test_phrase_detection_matches_hand_computed_results(spark):
    expected = {
        None: (0, 0, None, None, "", "", 0.0),
        "see MIT\nlicense; cc_by, or the mit-license": (
            9,
            3,
            1,
            7,
            "cc-by,mit",
            "cc-by,mit",
            0.5,
        ),
        "MİT license, mit licenseé, license mit": (6, 0, None, None, "", "", 0.0),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
    }
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert collect_by_doc_id(
        scan_licenses(make_documents_df(spark, expected)), *columns
    ) == list(expected.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_wrapped_and_edited_notices_match_only_their_own_license(
    spark, broadcast_bytes
):
    notices = {
        label: NOTICES[label] for label in ("gpl", "lgpl", "agpl", "isc", "cc-by-sa")
    }
    notices["bsd"] = NOTICES["bsd"].replace("following", "these")
    wrapped = (
        textwrap.fill(notice, 30, subsequent_indent=" * ")
        for notice in notices.values()
    )
    texts = [
        f"{generate_text(1, 17 * i)}\n{notice} {generate_text(2, 90)}"
        for i, notice in enumerate(wrapped)
    ]
    result_df = scan_licenses(
        make_documents_df(spark, texts), broadcast_bytes=broadcast_bytes
    )
    assert collect_by_doc_id(result_df, "labels", "score") == [
        (label, 18 / 19 if label == "bsd" else 1.0) for label in notices
    ]


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_template_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [
        generate_text(seed, rng.randrange(60), vocabulary=25) for seed in range(60)
    ]
    templates = [
        (f"t{size}", generate_text(-size - 99, size, vocabulary=25))
        for size in range(1, 11)
    ]
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(0, max(len(words) - 10, 1), 10):
            for label, template_text in templates:
                template_words = set(template_text.split())
                overlap = len(template_words & set(words[start : start + 20]))
                if 100 * overlap >= percent * len(template_words):
                    expected.append(
                        (doc_id, start, label, overlap / len(template_words))
                    )
    matches_df = match_templates(
        make_documents_df(spark, texts), templates, percent / 100
    )
    assert len(expected) > 100
    assert_same_rows(matches_df.drop("template", "is_best").collect(), expected)


@pytest.mark.parametrize(
    "templates", [[], [("blank", "...")], [("huge", "word " * 20_001)]]
)
def test_rejects_templates_that_are_empty_or_too_large_to_broadcast(spark, templates):
    with pytest.raises(ValueError, match="templates need words"):
        match_templates(make_documents_df(spark, []), templates)
