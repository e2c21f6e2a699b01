"""Japanese display labels for the buyer flags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.layout import AGE_LABELS, SEX_LABELS


def sex_label(flag: ColumnOrName) -> Column:
    """Map flag 1 to male and anything else to female. Filter out unknown flags first."""
    return when(as_column(flag) == "1", SEX_LABELS["1"]).otherwise(SEX_LABELS["2"])


def age_label(flag: ColumnOrName) -> Column:
    """Return the age band name prefixed with its flag, so that labels sort in age order.

    Unknown flags are returned unchanged.
    """
    label_map = map_from_arrays(lit(list(AGE_LABELS)), lit(list(AGE_LABELS.values())))
    return concat(flag, coalesce(try_element_at(label_map, as_column(flag)), lit("")))
