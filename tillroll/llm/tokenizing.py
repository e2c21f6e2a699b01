"""Batch tokenization with the `tokenizers` library, encoding each distinct word only once."""

import os
import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    list_array,
)
from tillroll.llm.words import WHITE_SPACE, WordEncoder, split_words

_TEXTS_PER_CALL = 1000
_WORDS_PER_TEXT = 50
_WORDS_PER_CALL = 1000
# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = '!"#$%&)*,-.:;?]'
_PROBE_TEXT = " It's two\twords,  not\r\none: é 12\n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class BatchTokenizer:
    """A broadcastable tokenizer loaded from a file. It does not add special tokens.

    Use `by_word` with tokenizers that split on whitespace and discard it. A text's ids are then the
    concatenation of its words' ids, so common words are encoded only once, which is several times
    faster. If trailing punctuation is split off too, `word`, `word,` and `word.` share that work.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._by_word = by_word
        tokenizer = self._load()
        self.id_limit = max(tokenizer.get_vocab().values()) + 1
        full_text, *words = tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        if by_word and full_text.ids != [
            token_id for word in words for token_id in word.ids
        ]:
            raise ValueError(f"{path} keeps white space, so it cannot encode by word")
        self._ends_piece = _end_of_word_mask(tokenizer, self.id_limit)
        self._letters, self._marks = _probe_character_classes(
            tokenizer, self._ends_piece
        )
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._lowers = normalize(string.ascii_uppercase) == normalize(
            string.ascii_lowercase
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the offsets that delimit each text."""
        if not self._by_word:
            return self._encode_each(texts)
        words = split_words(texts, WHITE_SPACE, lower=False)
        encode = (
            self._encode_in_halves
            if self._letters and self._marks
            else self._words.encode
        )
        ids, word_offsets = encode(words.vocabulary, words.numbers)
        return ids, word_offsets[words.bounds]

    def _encode_in_halves(
        self, vocabulary: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode letters and trailing punctuation separately. Words of any other form stay whole."""
        words = vocabulary.cast(pa.string())
        pattern = f"^[{self._letters}]+[{re.escape(self._marks)}]*$"
        is_splittable = pc.match_substring_regex(words, pattern)
        letters = pc.ascii_rtrim(
            pc.ascii_lower(words) if self._lowers else words, self._marks
        )
        punctuation = pc.utf8_ltrim(words, self._letters)
        parts = [
            pc.if_else(is_splittable, letters, words),
            pc.if_else(is_splittable, punctuation, ""),
        ]
        distinct = pa.concat_arrays(parts).cast(pa.binary()).dictionary_encode()
        interleaved = distinct.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = self._words.encode(distinct.dictionary, interleaved)
        return _take(ids, offsets[::2], word_indices)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but join letter-only words into texts to amortize per-text overhead."""
        words = words.cast(pa.string())
        is_pretoken = pc.match_substring_regex(words, f"^[{self._letters}]+$").to_numpy(
            False
        )
        pretokens = words.filter(is_pretoken)
        parts = [self._encode_each(words.filter(~is_pretoken))] + [
            self._encode_pieces(pretokens.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(pretokens), _WORDS_PER_CALL)
        ]
        ids = np.concatenate([ids for ids, _ in parts])
        lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
        return _take(
            ids,
            lengths_to_offsets(lengths),
            np.argsort(np.argsort(is_pretoken, kind="stable")),
        )

    def _encode_pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that are one pre-token each, finding their boundaries by end-of-word ids."""
        groups = list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        )
        ids, _ = self._encode_each(pc.binary_join(groups, " "))
        word_ends = np.flatnonzero(self._ends_piece[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for start in range(0, len(strings), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                strings[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets

    def _load(self) -> Tokenizer:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _library(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._encode_words if self._letters else self._encode_each)


def _end_of_word_mask(tokenizer: Tokenizer, id_limit: int) -> np.ndarray:
    """Return a mask of the ids whose token has the model's end-of-word suffix."""
    mask = np.zeros(id_limit, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        for token, token_id in tokenizer.get_vocab().items():
            mask[token_id] = token.endswith(suffix)
    return mask


def _probe_character_classes(
    tokenizer: Tokenizer, is_end_of_word: np.ndarray
) -> tuple[str, str]:
    """Return the letters the tokenizer keeps in one pre-token and the punctuation it splits off."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def is_pretoken(text: str) -> bool:
        return is_end_of_word[encode(text)].sum() == 1

    letters = "".join(c for c in _LETTERS if is_pretoken(c) and is_pretoken(f"{c}a{c}"))
    return letters, "".join(
        c for c in _PUNCTUATION if encode(f"a{c}") == encode("a") + encode(c)
    )


def _take(
    ids: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and offsets of the selected rows."""
    data, byte_offsets = flat_bytes(
        binary_array(ids, offsets).cast(pa.large_binary()).take(row_indices)
    )
    return data.view(np.int32), byte_offsets // 4
