"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions let an insult combined with the mention of a group score higher than their
separate contributions, which a linear model cannot express.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.llm.batches import (
    find_sorted,
    flatten_list_array,
    list_array,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
    text_udf,
)
from tillroll.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tillroll.llm.tables import sample_labelled_docs
from tillroll.llm.words import ASCII_NON_ALPHANUMERIC, hash_words, split_words
from tillroll.scratch import borrowed_table

STEM_LENGTHS = (3, 4, 5)
FORM_COUNTS = (2, 3)

_TERM_BITS = 40
_NUM_BUCKETS = 2**20
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over the sorted hash `buckets`. All other buckets are ignored."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        hashed = _build_binary_features(texts)
        matched, features = find_sorted(self.buckets, hashed.features)
        inputs = SparseRows(
            features, np.searchsorted(matched, hashed.bounds), len(self.buckets)
        )
        return pa.array(self.machine.probability(inputs))


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 30_000,
    rank: int = 8,
    epochs: int = 20,
    weight_penalty: float = 0.2,
    factor_penalty: float = 3.0,
    interaction_penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a model of the `toxic` label on the full text of up to `max_examples` labelled documents.

    Examples are selected by `sample_labelled_docs`. Terms are lowercased words and their stems
    (prefixes of `STEM_LENGTHS` characters), which generalize across word forms. A single word may
    share a prefix with an insult by chance, so a stem adds an extra term for each threshold in
    `FORM_COUNTS` reached by the number of distinct words that have it in the text.

    Terms are hashed into a fixed number of buckets. All buckets of each example are collected and
    fitted, so feature selection is left to regularization. Unless both classes are present, all
    texts get the same score, which is low except when every example is toxic.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        hashed = _build_binary_features(texts)
        return list_array(hashed.features.astype(np.int32), hashed.bounds)

    buckets_col = text_udf(docs_df.sparkSession, featurize, "array<int>", _SLICE_BYTES)(
        "text"
    )
    with borrowed_table(
        sample_labelled_docs(docs_df, labels_df, "toxic", max_examples)
    ) as sample_df:
        train_table = (
            sample_df.select("doc_id", "label", buckets_col.alias("buckets"))
            .toArrow()
            .sort_by("doc_id")
        )
    labels = train_table["label"].to_numpy()
    buckets, examples = _compact_buckets(
        *flatten_list_array(train_table["buckets"].combine_chunks())
    )
    feature_counts = np.diff(examples.bounds)
    example_stats = np.stack([np.ones(len(labels)), 1 - labels, feature_counts])
    doc_freq, nontoxic_doc_freq, interaction_counts = examples.feature_sums(
        example_stats
    )
    # Noise grows with the square root of the number of non-toxic texts that contain a term.
    weight_reg = weight_penalty * np.sqrt(1 + nontoxic_doc_freq)
    # A term interacts with every other term in its text, so even tiny factors can overfit long texts.
    factor_reg = (
        factor_penalty
        + weight_reg
        + interaction_penalty * interaction_counts / doc_freq
    )
    fitted = fit_factorization_machine(
        examples, labels, rank, epochs, weight_reg, factor_reg
    )
    is_active = (fitted.weights != 0) | fitted.factors.any(axis=1)
    pruned = FactorizationMachine(
        fitted.bias, fitted.weights[is_active], fitted.factors[is_active]
    )
    return ToxicityModel(buckets[is_active], pruned)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `score` in [0, 1] for each full `text`, and `predicted`: 1 if `score >= threshold`.

    Only `text` is read. Nulls are treated as empty text, which is scored on the model's bias alone.
    Duplicate rows get identical scores. No shuffle is required.
    """
    scored_df = docs_df.withColumn("score", _score(docs_df, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, leaving columns unchanged."""
    return docs_df.filter(_score(docs_df, model) < threshold)


def _score(docs_df: DataFrame, model: ToxicityModel) -> Column:
    return text_udf(docs_df.sparkSession, model.score, "double", _SLICE_BYTES)("text")


def _build_binary_features(texts: pa.Array) -> SparseRows:
    """Return the distinct hash buckets of each text's terms as sparse binary features."""
    keys, n_forms = _hash_words_and_stems(texts)
    multi_form_keys = [keys[n_forms >= count] ^ count for count in FORM_COUNTS]
    row_indices, terms = np.divmod(
        np.concatenate([keys, *multi_form_keys]), 2**_TERM_BITS
    )
    flat_indices = sorted_distinct(row_indices * _NUM_BUCKETS + terms % _NUM_BUCKETS)
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _NUM_BUCKETS)
    return SparseRows(flat_indices % _NUM_BUCKETS, offsets, _NUM_BUCKETS)


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (row index, word or stem hash) keys and the distinct word count for each."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    forms = pc.replace_substring_regex(
        lowercased, r"[^\pL\pM\pN]", ""
    ).dictionary_encode()
    hashes = [hash_words(forms.dictionary)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            forms.dictionary, 0, stem_length
        ).dictionary_encode()
        hashes.append(hash_words(stems.dictionary)[stems.indices.to_numpy()])
    terms = np.sort(np.stack(hashes, axis=1) >> (64 - _TERM_BITS)).astype(np.int64)
    # A short word equals its own stem, so deduplicate to count it as a single form.
    is_first = np.diff(terms, prepend=-1) != 0
    row_form_keys = (
        offsets_to_row_indices(words.bounds) << 32
        | forms.indices.to_numpy()[words.numbers]
    )
    row_indices, form_indices = np.divmod(sorted_distinct(row_form_keys), 2**32)
    keys = (row_indices[:, None] << _TERM_BITS | terms[form_indices])[
        is_first[form_indices]
    ]
    keys.sort()
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _compact_buckets(
    buckets: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted occupied buckets and the rows reindexed to use them as features."""
    is_occupied = np.zeros(_NUM_BUCKETS, bool)
    is_occupied[buckets] = True
    occupied = np.flatnonzero(is_occupied)
    bucket_to_feature = np.cumsum(is_occupied, dtype=np.int32) - 1
    return occupied, SparseRows(bucket_to_feature[buckets], offsets, len(occupied))
