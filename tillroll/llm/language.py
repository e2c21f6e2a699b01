"""Language identification by the lowest cross-entropy per character, with calibrated rejection."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tillroll.llm.batches import flatten_list_array, list_array, struct_array
from tillroll.llm.character_models import (
    CharacterModels,
    fit_character_models,
    with_model_scores,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_MAX_CALIBRATION_SHARE = 0.1
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.05, 2, 30)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with calibration parameters fitted on held-out texts.

    `sharpness` is the inverse temperature that converts cross-entropy differences to probabilities.
    `limits` holds the per-language cross-entropy thresholds above which a text is rejected.
    """

    models: CharacterModels
    sharpness: float
    limits: np.ndarray


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    max_grams: int = 1_000_000,
    calibration_texts: int = 10_000,
    false_rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Fit a model per `lang` on the full text of every labeled row that contains a letter.

    Up to 10% of each language's texts, and at most `calibration_texts` in total, are held out by
    text hash so that duplicates stay in the same split. The holdout calibrates the scores and sets
    each language's threshold for an expected false rejection rate of at most
    `false_rejection_rate`. A language with too few held-out texts to guarantee this rejects
    nothing. `max_grams` only caps the broadcast part of the models and does not affect results.
    Rows are not deduplicated.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    examples_df = (
        docs.select("lang", "text")
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    )
    language_stats = (
        examples_df.groupBy("lang")
        .agg(F.count("*"), F.max("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    cutoff = when(lit(False), 0.0)
    for lang, count, max_draw in language_stats:
        fraction = calibration_texts / len(language_stats) / count
        cutoff = cutoff.when(
            col("lang") == lang, min(_MAX_CALIBRATION_SHARE, fraction, max_draw)
        )
    is_holdout = col("draw") < cutoff
    languages = [lang for lang, _, _ in language_stats]
    models = fit_character_models(
        examples_df.filter(~is_holdout), languages, order, discount, max_grams
    )
    return _calibrate(
        models, examples_df.filter(is_holdout), calibration_texts, false_rejection_rate
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language from its full `text`, ignoring other columns. Adds:

    - `lang_pred`: the language whose model has the lowest `cross_entropy`, in bits per character;
    - `score`: its posterior probability among the trained languages;
    - `rejected`: whether that language's threshold is exceeded, e.g. by an unknown language.

    Null texts and texts without letters are `und` and rejected, with score 0 and null
    cross-entropy, as are all texts if no language was trained. Ties go to the first language in
    sorted order. Duplicate rows get identical predictions. No shuffle occurs unless the models
    exceed `max_grams`.
    """
    models = identifier.models
    predict = partial(
        _predict_languages, models.languages, identifier.sharpness, identifier.limits
    )
    return with_model_scores(docs, models, predict, _PREDICTION_SCHEMA)


def _predict_languages(
    languages: tuple[str, ...],
    sharpness: float,
    limits: np.ndarray,
    entropies: np.ndarray,
    sizes: np.ndarray,
) -> pa.Array:
    lang_indices = np.full(len(sizes), len(languages))
    min_entropy = np.full(len(sizes), np.nan)
    score = np.zeros(len(sizes))
    if languages:
        is_scorable = sizes > 0
        entropies = entropies[is_scorable]
        lang_indices[is_scorable], min_entropy[is_scorable] = entropies.argmin(
            axis=1
        ), entropies.min(axis=1)
        score[is_scorable] = _posteriors(entropies, sizes[is_scorable], sharpness).max(
            axis=1
        )
    return struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(lang_indices),
        score=score,
        cross_entropy=pa.array(min_entropy, mask=np.isnan(min_entropy)),
        rejected=~(min_entropy <= np.append(limits, 0)[lang_indices]),
    )


def _posteriors(
    entropies: np.ndarray, sizes: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropies to posterior probabilities with a softmax.

    Adjacent characters are not independent, so logits scale with the square root of text length.
    """
    excess = entropies - entropies.min(axis=1, keepdims=True, initial=np.inf)
    weights = np.exp(-sharpness * np.sqrt(sizes)[:, None] * excess)
    return weights / weights.sum(axis=1, keepdims=True)


def _calibrate(
    models: CharacterModels,
    holdout_df: DataFrame,
    max_texts: int,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    n_languages = len(models.languages)

    def pack_scores(entropies: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.arange(len(sizes) + 1) * n_languages
        return struct_array(
            entropies=list_array(entropies.ravel(), offsets), size=sizes
        )

    scored_df = with_model_scores(
        holdout_df, models, pack_scores, "entropies array<double>, size bigint"
    )
    metrics_df = scored_df.drop("text")
    sample = metrics_df.orderBy("draw", "lang").limit(max_texts).toArrow()
    entropies = flatten_list_array(sample["entropies"].combine_chunks())[0].reshape(
        len(sample), n_languages
    )
    label_mask = sample["lang"].to_numpy()[:, None] == np.array(
        models.languages, object
    )

    def log_loss(sharpness: float) -> float:
        probabilities = _posteriors(entropies, sample["size"].to_numpy(), sharpness)[
            label_mask
        ]
        return -np.log(np.maximum(probabilities, 1e-6)).sum()

    thresholds = []
    for lang_entropies, lang_mask in zip(entropies.T, label_mask.T):
        sorted_entropies = np.append(np.sort(lang_entropies[lang_mask]), np.inf)
        thresholds.append(
            sorted_entropies[
                int(np.ceil(len(sorted_entropies) * (1 - false_rejection_rate))) - 1
            ]
        )
    return LanguageIdentifier(
        models,
        float(min(_INVERSE_TEMPERATURE_GRID, key=log_loss)),
        np.array(thresholds),
    )
