"""Column expressions for parsing and aggregating receipt counts and amounts."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, ltrim, translate, when

from tillroll.functions.columns import ColumnOrName, as_column


def to_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII or full-width digits as a 32-bit integer, or return null.

    A plain cast would accept padding and reject full-width digits. Regex matching and `translate`
    are slow, so they run only on the rare values that contain anything besides ASCII digits.
    """
    text = as_column(text)
    normalized = translate(text, "０１２３４５６７８９", string.digits)
    return (
        when(ltrim(text, lit(string.digits)) == "", text)
        .when(text.rlike(r"\A[+-]?[0-9０-９]+\z"), normalized)
        .try_cast("int")
    )


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return as_column(numerator) / when(denominator > 0, denominator)
