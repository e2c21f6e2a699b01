"""Quality filtering with fixed base rules and a learned decision list, as Spark SQL expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.columns import let, text_or_empty, with_struct_fields
from tillroll.llm.decision_list import Rule, first_match, learn_rules
from tillroll.llm.tables import sample_labelled_docs

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full `text`, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_letters`, `n_capitals`: counts of `#*$%&|<>`, letters and uppercase letters.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `base_failed`: true if there are fewer than `MIN_WORDS` words, or more than
      `MAX_REPEAT_PERCENT` percent of them are in repeated trigrams.

    Null text is treated as empty: all counts are zero and it fails the base rules.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, "#*$%&|<>"),
            "n_letters": _count_characters(text, r"\p{L}"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    stats_df = with_struct_fields(
        docs, let(words, lambda ws: let(lines, lambda ls: build_stats(ws, ls)))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return stats_df.withColumn("base_failed", base_failed)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> tuple[Rule, ...]:
    """Learn a decision list to reject documents that pass the base rules but have `quality` 0.

    Trains on at most `max_examples` documents sampled by `sample_labelled_docs`, collecting only
    their statistics to the driver. Each rule must match at least `min_support` low-quality examples
    with a precision of at least `min_precision`. Returns no rules unless both classes are present.
    """
    examples = with_text_statistics(
        sample_labelled_docs(docs, labels, "quality", max_examples)
    )
    features = _rule_features()
    rows = examples.select(
        "doc_id", "base_failed", "label", *features.values()
    ).collect()
    training_rows = [row[2:] for row in sorted(rows) if not row.base_failed]
    label, *columns = np.array(training_rows, float).reshape(-1, len(features) + 1).T
    return learn_rules(
        dict(zip(features, columns)), label == 0, min_precision, min_support
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `with_text_statistics` columns, the first matching `rule` and a `kept` flag.

    A row is kept if it passes the base rules and matches no learned rule. Rows are evaluated
    independently in a single projection with no shuffle, so duplicate rows get identical results
    and ids may be null.
    """
    evaluated = with_text_statistics(docs).withColumn(
        "rule", first_match(rules, _rule_features())
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _rule_features() -> dict[str, Column]:
    """Return the features available to rules. Ties between conditions go to the earlier feature."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "n_letters"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "letter_share": safe_ratio("n_letters", "word_chars"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting n-grams to make duplicates adjacent."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return ngram["words"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def span_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW))

        return aggregate(transform(starts, span_length), lit(0), lambda acc, x: acc + x)

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    ngrams = transform(
        starts, lambda i: struct(get_ngram(i).alias("words"), i.alias("start"))
    )
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(size(words) > _REPEAT_WINDOW, count).otherwise(0)
