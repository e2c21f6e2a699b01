"""Parse raw lines into records with named, typed columns."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    raise_error,
    struct,
)
from pyspark.sql.types import IntegralType

from tillroll.functions import (
    age_label,
    sex_label,
    split_fields,
    split_quoted_fields,
    tidy_spaces,
    to_int,
    unquote,
)
from tillroll.layout import FIELDS

MEASURES = ("item_count", "line_price")

OnError = Literal["null", "drop", "fail"]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, evaluating each expensive expression only once per row.

    Catalyst inlines a derived column's expression into every filter that references it, so a line
    would be split once per predicate. Generator output is not inlined.
    """
    aliases = {name: f"_{name}" for name in columns}
    values = struct(*[column.alias(aliases[name]) for name, column in columns.items()])
    return (
        rows.select("*", inline(array(values)))
        .withColumns({name: col(alias) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def parse_and_drop_invalid(
    rows: DataFrame, *integer_cols: str, **parse_exprs: Column
) -> DataFrame:
    """Replace columns with their parsed values and drop rows where any fails to parse.

    `integer_cols` names the columns to parse as integers, and `parse_exprs` adds other parsed columns.
    """
    parsed_cols = {name: _as_integer(rows, name) for name in integer_cols} | parse_exprs
    return evaluate_once(rows, **parsed_cols).dropna(subset=list(parsed_cols))


def parse_records(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse `raw_line` into `fields`, `field_count` and the 20 named string columns.

    No rows are dropped. Missing trailing fields are null, and empty inner fields are empty
    strings. With `quoted`, lines are parsed as CSV, and malformed quoting makes all fields null.
    """
    splitter = split_quoted_fields if quoted else split_fields
    records = evaluate_once(lines, fields=splitter("raw_line")).selectExpr(
        "*",
        "array_size(fields) AS field_count",
        *[f"get(fields, {position}) AS {name}" for position, name in enumerate(FIELDS)],
    )
    return (
        records.withColumns({name: unquote(name) for name in FIELDS})
        if quoted
        else records
    )


def parse_measures(records: DataFrame, on_error: OnError = "null") -> DataFrame:
    """Parse `item_count` and `line_price` as integers.

    Depending on `on_error`, an invalid value becomes null, drops its record or fails the job.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    parsed_cols = {name: _as_integer(records, name) for name in MEASURES}
    if on_error == "fail":
        for name in MEASURES:
            parse_error = raise_error(
                format_string(f"{name} is not an integer: '%s'", name)
            )
            parsed_cols[name] = coalesce(parsed_cols[name], parse_error)
    parsed = evaluate_once(records, **parsed_cols)
    return parsed.dropna(subset=MEASURES) if on_error == "drop" else parsed


def select_measures(records: DataFrame, *dimensions: str) -> DataFrame:
    """Select only the columns needed for a report by item and `dimensions`."""
    return records.select("item_name", *dimensions, *MEASURES)


def normalize_item_names(records: DataFrame) -> DataFrame:
    """Collapse each run of whitespace in `item_name` to a single space."""
    return records.withColumn("item_name", tidy_spaces("item_name"))


def with_sex_label(rows: DataFrame) -> DataFrame:
    """Add `sex_label` to rows whose `buyer_sex` is known."""
    return rows.withColumn("sex_label", sex_label("buyer_sex"))


def with_age_label(rows: DataFrame) -> DataFrame:
    """Add `age_label`, the `buyer_age` flag followed by the name of its band."""
    return rows.withColumn("age_label", age_label("buyer_age"))


def _as_integer(rows: DataFrame, name: str) -> Column:
    is_integral = isinstance(rows.schema[name].dataType, IntegralType)
    return col(name) if is_integral else to_int(name)
