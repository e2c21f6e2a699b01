"""Column expressions for parsing and rebuilding comma-delimited lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring,
    substring_index,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.text import tidy_spaces
from tillroll.layout import FIELD_COUNT, FIELDS

# Possessive quantifiers keep matching linear and avoid recursion on lines of any length.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: ColumnOrName) -> Column:
    """Split on every comma, ignoring quoting, and drop trailing empty fields.

    An empty line has one field, a line of only commas has none, and a null line returns null.
    """
    line = as_column(line)
    trimmed = _strip_trailing_commas(line)
    return (
        when(~line.endswith(","), split(line, ","))
        .when(trimmed != "", split(trimmed, ","))
        .when(line.isNotNull(), array().cast("array<string>"))
    )


def category_field(line: ColumnOrName) -> Column:
    """Extract the category field from a line, or return an empty string if it is missing.

    This scans the raw bytes, which is much cheaper than splitting the whole line.
    """
    return substring_index(_skip_fields(line, FIELDS.index("category")), ",", 1)


def is_complete(line: ColumnOrName) -> Column:
    """Return whether `split_fields` would find all 20 fields, without splitting the line."""
    trailing_fields = _strip_trailing_commas(_skip_fields(line, FIELD_COUNT - 1))
    return coalesce(trailing_fields != "", lit(False))


def clean_line(line: ColumnOrName) -> Column:
    """Normalize whitespace in a complete line's item name and drop trailing empty fields.

    Only the name is extracted. The surrounding text, including extra fields, is copied unchanged.
    """
    name_index = FIELDS.index("item_name")
    remainder = _skip_fields(line, name_index)
    return concat_ws(
        ",",
        substring_index(line, ",", name_index),
        tidy_spaces(substring_index(remainder, ",", 1)),
        _strip_trailing_commas(_skip_fields(remainder, 1)),
    )


def is_well_quoted(line: ColumnOrName) -> Column:
    """Return whether every field that starts with a quote ends with a matching closing quote."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")


def split_quoted_fields(line: ColumnOrName) -> Column:
    """Split like `split_fields`, but preserve quoted commas. Return null for malformed quoting.

    The fields keep their quotes; see `unquote`. Spark's CSV reader is unsuitable here because it
    silently repairs malformed quoting instead of reporting it.
    """
    line = as_column(line)
    terminated = concat(_strip_trailing_commas(line), lit(","))
    return when(~line.contains('"'), split_fields(line)).when(
        is_well_quoted(line), regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),"), 1)
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip the outer quotes from a quoted field and unescape doubled quotes."""
    field = as_column(field)
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _strip_trailing_commas(text: Column) -> Column:
    return rtrim(text, lit(","))


def _skip_fields(line: ColumnOrName, count: int) -> Column:
    skipped_bytes = octet_length(substring_index(line, ",", count))
    return substr(as_column(line).cast("binary"), skipped_bytes + 2).cast("string")
