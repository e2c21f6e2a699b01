"""Column expressions for parsing receipt records. Only `fold_name` runs outside the JVM."""

from tillroll.functions.barcodes import check_digit_ok
from tillroll.functions.fields import (
    category_field,
    clean_line,
    is_complete,
    is_well_quoted,
    split_fields,
    split_quoted_fields,
    unquote,
)
from tillroll.functions.labels import age_label, sex_label
from tillroll.functions.numbers import ratio, sum_or_zero, to_int
from tillroll.functions.text import (
    character_grams,
    filled,
    fingerprint,
    fold_name,
    null_if_empty,
    tidy_spaces,
)
from tillroll.functions.times import (
    hour_of_day,
    month_of_year,
    sale_date,
    sale_time,
    seconds_since_epoch,
    start_of_hour,
)

__all__ = [
    "age_label",
    "category_field",
    "character_grams",
    "check_digit_ok",
    "clean_line",
    "filled",
    "fingerprint",
    "fold_name",
    "hour_of_day",
    "is_complete",
    "is_well_quoted",
    "month_of_year",
    "null_if_empty",
    "ratio",
    "sale_date",
    "sale_time",
    "seconds_since_epoch",
    "sex_label",
    "split_fields",
    "split_quoted_fields",
    "start_of_hour",
    "sum_or_zero",
    "tidy_spaces",
    "to_int",
    "unquote",
]
