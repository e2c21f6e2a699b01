import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text, table
from tillroll.llm import near_duplicates
from tillroll.llm.cores import MIN_CLUSTER_SIZE
from tillroll.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tillroll.llm.set_join import JaccardThreshold, link_sets
from tillroll.llm.shingles import shared_tokens
from tillroll.llm.words import WHITE_SPACE, hash_words_in_texts


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng.random(), 1, 30
        ).split()
    return " ".join(words)


def make_sets_df(spark, n_sets: int, set_size: int, tokens_expr: str):
    return spark.range(n_sets).selectExpr(
        "id AS node",
        "id AS fingerprint",
        f"{set_size}L AS size",
        "1L AS copies",
        f"{tokens_expr} AS tokens",
    )


def brute_force_near_duplicates(
    texts: list[str], n: int, percent: int
) -> list[tuple[int, int, int]]:
    shingles = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
        for words in map(str.split, texts)
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingles)
            if a and 100 * len(a & b) >= percent * len(a | b)
        }
        for a in shingles
    ]
    component_ids, previous_ids = list(range(len(shingles))), None
    while component_ids != previous_ids:
        previous_ids = component_ids
        component_ids = [
            min(previous_ids[j] for j in neighbours | {i})
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (len(shingles[i]), component_ids[i], len(neighbours - {i}))
        for i, neighbours in enumerate(adjacency)
    ]


@pytest.mark.parametrize(
    ("n", "percent", "block_tokens"),
    [(4, 85, 250_000), (2, 70, 4000), (1, 60, 1), (3, 100, 4000)],
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, block_tokens):
    rng = random.Random(n)
    texts = [
        generate_text(seed, rng.randrange(90), vocabulary=60) for seed in range(40)
    ]
    for _ in range(260):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(3), rng))
    texts += [
        apply_random_edits(generate_text(99, 80), rng.randrange(4), rng)
        for _ in range(150)
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), n, percent / 100, block_tokens
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_near_duplicates(texts, n, percent)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = [generate_text(1, n_words) for n_words in (23, 20, 26, 17)] + [
        generate_text(1, 20).upper(),
        "É",
        "é",
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), 4, 0.85, broadcast_bytes=0
    )
    expected = [(0, 3), (0, 2), (0, 1), (3, 0), (0, 2), (5, 0), (6, 0)]
    assert collect_by_doc_id(groups_df, "component_id", "n_links") == expected


def test_keeps_one_row_per_duplicate_group(spark):
    first = generate_text(1, 99)
    second = generate_text(2, 99)
    third = generate_text(3, 99)
    expected = [
        (4, first),
        (4, second),
        (None, third),
        (1, None),
        (1, None),
        (2, " "),
        (3, " "),
    ]
    duplicates = [(4, first), (9, f"{first} more"), (None, second), (None, third)]
    docs = table(spark, "documents", duplicates + expected).withColumn(
        "row", lit("mine")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize(
    ("shared", "size"), [(20, 21), (100, 112)], ids=["core", "loose"]
)
def test_large_cluster_has_bounded_output_and_exact_link_counts(spark, shared, size):
    n_sets = 1500
    sets_df = make_sets_df(spark, n_sets, size, f"sequence(1L, {shared})")
    links_df = link_sets(
        sets_df, JaccardThreshold(Fraction(4, 5)), block_tokens=100_000
    )
    assert links_df.count() < 10 * n_sets
    assert [n for _, n in links_df.groupBy("node").sum("links").collect()] == [
        n_sets - 1
    ] * n_sets


def test_core_skips_block_comparisons_even_when_members_lack_anchor(spark):
    n_sets = 60_000
    sets_df = make_sets_df(spark, n_sets, 40, "array_remove(sequence(0L, 39), id % 40)")
    links_df = link_sets(sets_df, JaccardThreshold(Fraction(4, 5)))
    assert links_df.dropna().count() == n_sets - 1
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("total"))
    assert degrees_df.groupBy("total").count().collect() == [(n_sets - 1, n_sets)]


def test_links_within_between_and_outside_cores_match_brute_force(spark):
    rng = random.Random(7)
    original_text = generate_text(1, 200)
    base_texts = [
        original_text,
        apply_random_edits(original_text, 5, rng),
        generate_text(2, 150),
    ]
    texts = [
        apply_random_edits(base_text, rng.choice((0, 1, 1, 1, 2, 3, 5, 8)), rng)
        for base_text in base_texts
        for _ in range(5 * MIN_CLUSTER_SIZE)
    ]
    rng.shuffle(texts)
    docs = make_documents_df(spark, texts)
    expected = brute_force_near_duplicates(texts, 4, 85)
    groups_df = group_near_duplicates(docs, 4, 0.85, block_tokens=2000)
    assert (
        collect_by_doc_id(groups_df, "n_shingles", "component_id", "n_links")
        == expected
    )
    deduped_df = drop_near_duplicates(docs, 4, 0.85, block_tokens=2000)
    assert collect_by_doc_id(deduped_df, "doc_id") == sorted(
        {component for _, component, _ in expected}
    )


@pytest.mark.parametrize("with_original", [False, True])
def test_variants_are_connected_only_through_original(spark, with_original):
    n_sets = 4 * MIN_CLUSTER_SIZE
    size_col = when((col("node") == 5) & lit(with_original), 100).otherwise(col("size"))
    sets_df = make_sets_df(spark, n_sets, 120, "sequence(1L, 100)").withColumn(
        "size", size_col
    )
    links_df = link_sets(
        sets_df, JaccardThreshold(Fraction(4, 5)), block_tokens=4000, count_links=False
    )
    assert links_df.dropna().count() == (n_sets - 1 if with_original else 0)


def test_shuffles_full_shingle_sets_only_for_candidate_documents(spark, monkeypatch):
    unique_texts = [
        " ".join(f"w{doc_id}x{i}" for i in range(400)) for doc_id in range(30)
    ]
    texts = [f"{generate_text(1, 20)} {text}" for text in unique_texts]
    texts += [f"{texts[0]} more", texts[1]]
    candidate_texts = []

    def spy_shared_tokens(docs, *args):
        candidate_texts.extend(row.text for row in docs.collect())
        return shared_tokens(docs, *args)

    monkeypatch.setattr(near_duplicates, "shared_tokens", spy_shared_tokens)
    assert collect_by_doc_id(
        drop_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    ) == list(range(30))
    assert sorted(candidate_texts) == [texts[0], texts[30]]


def test_word_hashes_ignore_only_ascii_case():
    words = [
        "a" * size + suffix
        for size in range(1, 27)
        for suffix in ("", "b", "B", "\0", "é", "É")
    ]
    words += [
        "12345678" + "abcdefgh" + "ABCDEFGI",
        "12345678" + "abcdefgi" + "ABCDEFGH",
    ]
    hashes, offsets = hash_words_in_texts(
        pa.array(["", "\t".join(words), *words]), WHITE_SPACE
    )
    lowercased = [word.encode().lower() for word in 2 * words]
    assert offsets.tolist() == [0, 0, *range(len(words), len(lowercased) + 1)]
    assert len(set(zip(lowercased, hashes))) == len(set(lowercased)) == len(set(hashes))
