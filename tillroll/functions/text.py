"""Column expressions for free-text fields."""

import operator
import string
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sha2,
    translate,
    unhex,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column

# ASCII whitespace and the ideographic space. No-break and em spaces are treated as text.
WHITE_SPACE = " \t\n\v\f\r\u3000"


def tidy_spaces(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space, without trimming.

    Most names are already normalised, and substring checks detect that much faster than a regex.
    """
    text = as_column(text)
    irregular_spaces = ["  ", *WHITE_SPACE.lstrip(" ")]
    needs_cleanup = reduce(operator.or_, map(text.contains, irregular_spaces))
    return when(
        needs_cleanup, regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    ).otherwise(text)


def filled(*columns: ColumnOrName) -> Column:
    """Return a predicate matching rows where none of the columns is null or empty."""
    return reduce(operator.and_, (as_column(column) != "" for column in columns))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that aggregates skip them."""
    return when(filled(text), as_column(text))


def fingerprint(text: ColumnOrName) -> Column:
    """Return a SHA-256 digest to use as a fixed-size shuffle key for a line of any length."""
    return unhex(sha2(text, 256))


def character_grams(text: ColumnOrName, size: int) -> Column:
    """Extract all character n-grams of `size` code points, in order."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def fold_name(name: ColumnOrName) -> Column:
    """Normalise a name to Unicode NFKC, lowercase ASCII letters and remove spaces.

    Spark has no built-in Unicode normalisation, so apply this to distinct names, not to every sale.
    """

    @pandas_udf("string")
    def normalise_nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return translate(
        normalise_nfkc(name), string.ascii_uppercase + " ", string.ascii_lowercase
    )
