import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tillroll.llm import queries
from tillroll.llm.batches import lengths_to_offsets, flat_bytes
from tillroll.llm.piece_merging import MergeRules
from tillroll.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tillroll.llm.tables import corpus_table
from tillroll.llm.tokenizing import tokenizer_file
from tillroll.llm.words import WordEncoder


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("copies", [1, 30])
def test_merge_prefers_highest_score_then_leftmost_pair(copies):
    scores = {"a": 0, "b": 0, "c": 0, "ab": -2, "bc": -1, "aa": -3}
    rules = MergeRules(
        {piece: (n, score) for n, (piece, score) in enumerate(scores.items())}, 6
    )
    word = np.array([ord(letter) for letter in "abcaaac" * copies])
    symbols, _ = rules.merge(word, np.array([0, len(word)]))
    assert [list(scores)[symbol] for symbol in symbols] == [
        "a",
        "bc",
        "aa",
        "a",
        "c",
    ] * copies


def test_encode_matches_sentencepiece_on_random_texts(model_path, library):
    rng = random.Random(0)
    alphabets = ["ab ", "the rin", " \n\r;{}", "-=*", "é▁ 🍮𪚥a1", "ing"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(200)))
        for _ in range(1500)
    ]
    ids, offsets = PieceCodec(model_path).encode(texts, check_every=len(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == library.encode(
        texts
    )


def test_decode_matches_sentencepiece_on_random_ids(model_path, library):
    rng = random.Random(0)
    rows = [
        rng.choices([0, *range(3, 400), 28705], k=rng.randrange(9)) for _ in range(2000)
    ]
    rows += [[1, 272, 2, 272], [35, 272], [1, 28705, 272]]
    ids = np.array([piece for row in rows for piece in row])
    decoded = PieceCodec(model_path).decode(
        ids, lengths_to_offsets([len(row) for row in rows])
    )
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_encode_raises_on_sentencepiece_mismatch(model_path, monkeypatch):
    monkeypatch.setattr(
        MergeRules, "word_bounds", lambda _, text, bounds: np.arange(len(text) + 1)
    )
    with pytest.raises(ValueError, match="differ from the library"):
        PieceCodec(model_path).encode(["whole words"])


def test_round_trip_handles_edge_case_and_long_texts(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "ab" * 100_000]
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, texts), model_path), model_path
    )
    ids = library.encode([text or "" for text in texts])
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded_text") == [
        (row, library.decode(row)) for row in ids
    ]


def test_decode_skips_null_ids(spark, model_path):
    df = spark.createDataFrame(
        [(0, None), (1, [None, 272])], "doc_id int, token_ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(df, model_path), "decoded_text") == [
        "",
        "the",
    ]


def test_word_cache_eviction_does_not_change_ids():
    encoder = WordEncoder(flat_bytes, memory_bytes=100)
    for seed in range(9):
        words = pa.array(
            generate_text(seed, 20, vocabulary=12).split(), pa.binary()
        ).dictionary_encode()
        ids, _ = encoder.encode(words.dictionary, words.indices)
        assert bytes(ids.tolist()) == b"".join(words.to_pylist())


def test_round_trip_query_digests_match_sentencepiece(spark, data_dir, library):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    rows = library.encode(
        collect_by_doc_id(corpus_table(spark, data_dir, "documents"), "text")
    )
    result_df = queries.sentencepiece_round_trip(spark, data_dir)
    assert collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), hash_text(",".join(map(str, ids))), hash_text(library.decode(ids)))
        for ids in rows
    ]
