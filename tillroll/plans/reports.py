"""The report job: read receipt files and write one directory of sorted lines per slice."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillroll.files import Paths
from tillroll.functions import category_field, filled
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.records import parse_records
from tillroll.operators.reports import (
    ITEM,
    TOTALS,
    Report,
    validate_sales,
    validate_sales_lines,
)
from tillroll.plans.tally import tally
from tillroll.session import run_concurrently
from tillroll.sinks.slices import (
    TextLayout,
    slices_to_dataframe,
    read_rows,
    replace_slices,
    tab_separated_line,
)
from tillroll.sources.lines import read_lines


def run_report(
    spark: SparkSession,
    input_path: Paths,
    output: str,
    report: Report = ITEM,
    selection: Selection = DESSERTS,
    *,
    strict: bool = False,
    quoted: bool = False,
) -> None:
    """Run a report on a text file, directory or glob pattern. See `store_report`."""
    lines = read_lines(spark, input_path)
    store_report(lines, output, report, selection, strict=strict, quoted=quoted)


def store_report(
    lines: DataFrame,
    output: str,
    report: Report = ITEM,
    selection: Selection = DESSERTS,
    *,
    strict: bool = False,
    quoted: bool = False,
) -> None:
    """Overwrite only the selected slices under `output`, including those that are now empty.

    Invalid lines are written to their slice of `<output>/_rejected`. With `strict`, they fail the
    run before anything is written. With `quoted`, lines are parsed as CSV, so names may contain
    commas.
    """
    validated = validate_sales_lines(lines, selection, report.flags, quoted)
    slice_values = list(
        product(*(selection.values(name) for name in report.slice_columns))
    )
    slices = slices_to_dataframe(lines.sparkSession, report.slice_columns, slice_values)
    _store_slices(validated, lines.columns, output, report, slices, strict)


def store_categories(
    lines: DataFrame, output: str, categories: DataFrame, *, strict: bool = False
) -> None:
    """Write the item report like `store_report`, for a table of any number of `category` values."""
    slices = categories.filter(filled("category")).select("category").distinct()
    selected = broadcast_if_small(slices.toDF("chosen"))
    line_category = category_field("raw_line")
    is_selected = col("chosen").isNotNull()
    relevant = lines.join(selected, line_category == col("chosen"), "left").filter(
        is_selected | (coalesce(line_category, lit("")) == "")
    )
    _store_slices(
        validate_sales(parse_records(relevant), is_selected),
        lines.columns,
        output,
        ITEM,
        slices,
        strict,
    )


def read_report(spark: SparkSession, output: str, report: Report = ITEM) -> DataFrame:
    """Read the rows of a stored report."""
    return read_rows(spark, output, report.slice_columns, line_schema(report.line))


def line_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema string for the columns of a report line."""
    return ", ".join(
        f"{name} {'bigint' if name in TOTALS else 'string'}" for name in columns
    )


def text_layout(report: Report) -> TextLayout:
    """Return the on-disk layout of a report."""
    return TextLayout(
        report.slice_columns, report.line_keys, tab_separated_line(report.line)
    )


def _store_slices(
    validated: DataFrame,
    source_columns: Sequence[str],
    output: str,
    report: Report,
    slices: DataFrame,
    strict: bool,
) -> None:
    with tally(validated, report.keys, report.slice_columns, source_columns) as result:
        if strict:
            result.fail_on_rejects()
        run_concurrently(
            validated.sparkSession,
            lambda: replace_slices(result.totals, output, text_layout(report), slices),
            lambda: result.set_rejects_aside(output, slices),
        )
