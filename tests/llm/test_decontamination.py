import random

import numpy as np
import pytest

from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text, table
from tillroll.llm.decontamination import drop_contaminated, find_contamination
from tillroll.llm.fm_index import FMIndex, suffix_array


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, 1), (63, 1), (64, 2), (700, 3), (700, 300)]
)
def test_fm_index_matches_linear_scan(size, alphabet):
    rng = np.random.default_rng(size)
    text = rng.integers(1, alphabet + 1, size).tolist()
    text_with_sentinel = [*text, 0]
    expected_suffix_array = sorted(
        range(size + 1), key=lambda start: text_with_sentinel[start:]
    )
    assert suffix_array(np.array(text_with_sentinel)).tolist() == expected_suffix_array

    query = text + rng.integers(1, alphabet + 1, 50).tolist()
    starts = rng.integers(0, len(query) - 6, 80)
    lengths = rng.integers(1, 7, 80)
    index = FMIndex(np.array(text))
    for start, length, first_row, count in zip(
        starts, lengths, *index.search(np.array(query), starts, lengths)
    ):
        expected = [
            i
            for i in range(size)
            if text[i : i + length] == query[start : start + length]
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)
    texts = [generate_text(seed, rng.randrange(40), vocabulary=5) for seed in range(80)]
    items = {
        i: generate_text(1000 + i, rng.randrange(3, 9), vocabulary=5) for i in range(20)
    }
    expected = []
    for words in map(str.split, texts):
        hits, matched_ids = set(), set()
        for item_id, item in items.items():
            item = item.split()
            width = min(len(item), 4)
            ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
            for start in range(len(words)):
                if words[start : start + width] in ngrams:
                    hits.update(range(start, start + width))
                    matched_ids.add(str(item_id))
        clean_words = [
            word for position, word in enumerate(words) if position not in hits
        ]
        expected.append(
            (
                len(hits),
                len([i for i in hits if i - 1 not in hits]),
                sorted(matched_ids),
                clean_words,
            )
        )
    benchmark = table(spark, "benchmark", items.items())
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark, window=4, **sizes
    )
    actual = collect_by_doc_id(result_df, "n_hit", "spans", "items", "clean_text")
    assert [
        (n, len(spans), ids, text.split()) for n, spans, ids, text in actual
    ] == expected


def test_spans_use_word_and_byte_offsets_and_do_not_cross_documents(spark):
    texts = ["é, Ab-cé! x", "ab", "cé", "ab CÉ", None]
    benchmark = table(spark, "benchmark", [(1, "ab cé")])
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1), benchmark
    )
    assert collect_by_doc_id(result_df, "spans", "clean_text") == [
        ([(1, 2, 4, 10)], "é, ! x"),
        *(([], text) for text in texts[1:]),
    ]


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    item = generate_text(1, 13)
    texts = [
        f"{item} {generate_text(2, 247)}",
        f"{item} {generate_text(2, 248)}",
        generate_text(1, 12),
    ]
    cleaned_df = drop_contaminated(
        make_documents_df(spark, texts), table(spark, "benchmark", [(1, item)])
    )
    assert collect_by_doc_id(cleaned_df, "text") == [
        f" {generate_text(2, 248)}",
        generate_text(1, 12),
    ]
