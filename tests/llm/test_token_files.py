import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    table,
)
from tillroll.llm import queries
from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.huffman import HuffmanCode, checkpoint_counts, code_lengths
from tillroll.llm.tables import corpus_table
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import BatchTokenizer, tokenizer_file


def reference_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return BatchTokenizer(tokenizer_file(queries.WORD_TOKENIZER), by_word=True)


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 40, 1, 2, 9, 4])
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        counts @ lengths for lengths in candidates if sum(0.5**n for n in lengths) <= 1
    )
    *lengths, unused_length = code_lengths(np.append(counts, 0), max_bits).tolist()
    assert (counts @ lengths, sum(0.5**n for n in lengths), unused_length) == (
        min_cost,
        1,
        0,
    )
    assert max(lengths) <= max_bits


def test_code_lengths_raises_on_too_many_symbols():
    with pytest.raises(ValueError, match="cannot code 5 symbols"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8))
    data, _, _ = code.encode(np.arange(4), np.array([0, 4]))
    assert "".join(map(str, np.unpackbits(data))) == "".join(
        ["10", "0", "110", "111", "0" * 7]
    )


@pytest.mark.parametrize(("symbols", "max_bits"), [(1, 1), (2, 8), (40, 25), (40, 6)])
def test_sequences_decode_from_checkpoints(symbols, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(symbols), max_bits))
    sizes = np.array([1, 255, 0, 256, 257, 3000, 2])
    values = np.random.default_rng(0).integers(0, symbols, sizes.sum())
    data, byte_offsets, checkpoints = code.encode(values, lengths_to_offsets(sizes))
    checkpoints += np.repeat(8 * byte_offsets[:-1], checkpoint_counts(sizes))
    assert code.decode(data, checkpoints, sizes).tolist() == values.tolist()


def test_token_files_store_all_tokens_in_doc_id_order(spark, tmp_path, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed, seed) for seed in range(150)),
    ]
    doc_ids = [*range(-5, len(texts) - 6), None]
    docs_df = table(spark, "documents", list(zip(doc_ids, texts))[::-1])
    index_df = write_token_files(
        docs_df, str(tmp_path), tokenizer, 1, block_checkpoints=9, file_bytes=1
    )
    assert len(list(tmp_path.glob("*.huff"))) == index_df.count() > 20

    rows = read_token_files(index_df, str(tmp_path)).orderBy("start").collect()
    expected = [[*row, 1] for row in reference_token_ids(texts)]
    starts = accumulate(map(len, expected), initial=0)
    assert [(r.doc_id, r.start, r.token_ids) for r in rows] == list(
        zip(doc_ids, starts, expected)
    )
    single_block_df = index_df.filter("first_doc_id <= 99 AND 99 <= last_doc_id")
    assert rows[104] in read_token_files(single_block_df, str(tmp_path)).collect()


def test_read_raises_on_corrupted_file(spark, tmp_path, tokenizer):
    index_df = write_token_files(
        make_documents_df(spark, [generate_text(1, 99)]), str(tmp_path), tokenizer, 1
    )
    # Corrupt the file by zeroing its last 9 bytes.
    [file] = tmp_path.glob("*.huff")
    file.write_bytes(file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(index_df, str(tmp_path)).collect()


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    name = "byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[1:]
    with pytest.raises(ValueError, match="cannot encode by word"):
        BatchTokenizer(tokenizer_file(name), by_word=True)
    ids, offsets = BatchTokenizer(tokenizer_file(name)).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_uncached_words_are_packed_into_few_tokenizer_inputs(monkeypatch):
    tokenizer = BatchTokenizer(tokenizer_file(queries.WORD_TOKENIZER), by_word=True)
    batch_sizes = []
    encode_each = tokenizer._encode_each
    monkeypatch.setattr(
        tokenizer,
        "_encode_each",
        lambda texts: batch_sizes.append(len(texts)) or encode_each(texts),
    )
    texts = [
        "".join(parts)
        for parts in product(*["aTéßΣж"] * 3, ["", ",", "?!", "%%%", '."'])
    ]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)
    assert sum(batch_sizes) < len(texts) / 10


@pytest.mark.parametrize(
    "words", ["İ a.b it's a1", "\xa0 é ... a</w>", "a<|endoftext|>."]
)
def test_mixed_edge_case_and_plain_words_match_reference_ids(words):
    texts = [f"one {words} two", *words.split(" "), "two one"]
    tokenizer = BatchTokenizer(tokenizer_file(queries.WORD_TOKENIZER), by_word=True)
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


def test_round_trip_query_matches_reference_ids(spark, data_dir):
    texts = collect_by_doc_id(corpus_table(spark, data_dir, "documents"), "text")
    rows = [np.array([*ids, 1], "<u4") for ids in reference_token_ids(texts)]
    expected = zip(
        accumulate(map(len, rows), initial=0), map(len, rows), map(zlib.crc32, rows)
    )
    result_df = queries.token_file_round_trip(spark, data_dir)
    assert collect_by_doc_id(result_df, "start", "n_tokens", "ids_crc32") == list(
        expected
    )
