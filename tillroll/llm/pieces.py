"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback."""

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from tillroll.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    flatten_list_array,
    list_array,
    struct_array,
    text_udf,
)
from tillroll.llm.columns import with_struct_fields
from tillroll.llm.piece_merging import MergeRules
from tillroll.llm.words import WordEncoder
from tillroll.session import ship_library

_SPACE_MARK = "▁"
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")
# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_SLICE_BYTES = 2 * 1024 * 1024


def encode_pieces(
    docs: DataFrame, model_path: str, decode: bool = False, check_every: int = 1
) -> DataFrame:
    """Tokenize each full `text` into a `token_ids` column, without BOS or EOS tokens.

    If `decode` is set, also decode the ids into `decoded_text`. The first text of each Arrow batch
    and every `check_every`-th after it are validated against the sentencepiece library, and any
    mismatch fails the job. Once a vocabulary is validated, raising `check_every` saves most of the
    runtime.

    Null or empty text produces no ids and decodes to an empty string. Rows are encoded
    independently, so duplicate rows get identical ids. There is no shuffle, and only the model file
    is broadcast.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.value.encode(texts.to_pylist(), check_every)
        decoded = {"decoded_text": codec.value.decode(ids, offsets)} if decode else {}
        return struct_array(token_ids=list_array(ids, offsets), **decoded)

    schema = "token_ids array<int>" + (", decoded_text string" if decode else "")
    return with_struct_fields(
        docs, text_udf(docs.sparkSession, encode, schema, _SLICE_BYTES)("text")
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded_text` column.

    Null arrays, null ids and control ids produce no text, and each invalid UTF-8 byte is replaced
    with U+FFFD. An out-of-vocabulary id fails the job.
    """
    ship_library(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(PieceCodec(model_path))
    decode_udf = arrow_udf(
        lambda ids: codec.value.decode(*flatten_list_array(ids)), "string"
    )
    return df.withColumn("decoded_text", decode_udf(array_compact("token_ids")))


class PieceCodec:
    """Broadcastable SentencePiece codec. Each worker builds its lookup tables lazily."""

    def __init__(self, model_path: str):
        self._model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        self._size = processor.vocab_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._adds_space = processor.normalize("a") != "a"
        if processor.unk_id() in self._byte_ids:
            raise ValueError(f"{model_path} has no byte fallback")

    def encode(
        self, texts: list[str], check_every: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        normalized = [self._library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        word_offsets = self._rules.word_bounds(code_points, text_offsets)
        words = binary_array(code_points, word_offsets).dictionary_encode()
        ids, word_token_offsets = self._words.encode(words.dictionary, words.indices)
        offsets = word_token_offsets[np.searchsorted(word_offsets, text_offsets)]
        for row in range(0, len(texts), check_every):
            if ids[offsets[row] : offsets[row + 1]].tolist() != self._library.encode(
                texts[row]
            ):
                raise ValueError(
                    "the ids differ from the library's: is this a plain BPE model?"
                )
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a flat array of token ids into one string per row, delimited by `offsets`."""
        data, piece_offsets = flat_bytes(self._surfaces.take(ids))
        data = data.tobytes()
        byte_offsets = piece_offsets[offsets]
        first_pieces = np.searchsorted(piece_offsets, byte_offsets, "right") - 1
        literal_space_ids = (self._byte_ids[ord(" ")], self._library.unk_id())
        texts = []
        for start, end, first_piece in zip(
            byte_offsets, byte_offsets[1:], first_pieces
        ):
            text = _decode_utf8_lossy(data[start:end])
            if self._adds_space and text and ids[first_piece] not in literal_space_ids:
                text = text.removeprefix(" ")
            texts.append(text)
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(words)
        symbols, offsets = self._rules.merge(data.view("<u4"), offsets // 4)
        is_unknown = symbols >= self._size
        unknown_chars = (symbols[is_unknown] - self._size).astype("<u4")
        token_counts = np.ones_like(symbols)
        token_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown_chars, "right"
        )
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[utf8_bytes]
        return ids, lengths_to_offsets(token_counts)[offsets]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _rules(self) -> MergeRules:
        processor = self._library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in range(self._size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        return MergeRules(pieces, self._size)

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._encode_words)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each piece as bytes, indexed by token id."""
        processor = self._library
        surfaces = [
            (
                processor.decode([piece_id]).encode()
                if processor.is_control(piece_id) or processor.is_unknown(piece_id)
                else processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
            for piece_id in range(self._size)
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _UNDECODABLE_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)
