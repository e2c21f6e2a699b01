"""Compute the item, month, hour, sex and age reports in a single pass over the sales.

All five share one schema: `report_name`, `buyer_flag` and `category` identify a slice, and
`item_name` and `time_value` (the month or hour) identify a line within it. Columns that a report
does not use are null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline_outer, lit, struct, when

from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.reports import (
    AGE,
    HOUR,
    ITEM,
    MONTH,
    SEX,
    TOTALS,
    Report,
    drop_rejected,
    sales_totals,
    validate_sales,
)
from tillroll.sources.literals import literal_table

SUITE = (ITEM, MONTH, HOUR, SEX, AGE)
SLICE_KEYS = ("report_name", "buyer_flag", "category")
LINE_KEYS = ("item_name", "time_value")
SUITE_KEYS = (*SLICE_KEYS, *LINE_KEYS)


class SuiteSlice(NamedTuple):
    """The key of one output partition of a report."""

    report_name: str
    buyer_flag: str | None
    category: str


def list_suite_slices(
    selection: Selection = DESSERTS, reports: Sequence[Report] = SUITE
) -> list[SuiteSlice]:
    """List every slice that a run covers (63 by default), including those without sales."""
    return [
        SuiteSlice(report.name, flag, category)
        for report in reports
        for flag in (selection.values(*report.flags) if report.flags else [None])
        for category in selection.values("category")
    ]


def slice_table(spark: SparkSession, slices: Sequence[SuiteSlice]) -> DataFrame:
    """Convert a list of slices to a DataFrame."""
    return literal_table(spark, SLICE_KEYS, slices)


def fill_missing_slices(metrics: DataFrame, slices: Sequence[SuiteSlice]) -> DataFrame:
    """Return exactly one row per listed slice, filling missing `metrics` with zeros."""
    join_key = struct(*SLICE_KEYS).alias("slice")
    keyed_metrics = metrics.select(join_key, "*").drop(*SLICE_KEYS)
    all_slices = slice_table(metrics.sparkSession, slices).select(join_key, "*")
    return all_slices.join(keyed_metrics, "slice", "left").drop("slice").fillna(0)


def case_by_report(build_expr: Callable[[Report], Column]) -> Column:
    """Build a conditional expression that branches on the row's `report_name`."""
    cases = [
        when(col("report_name") == report.name, build_expr(report)) for report in SUITE
    ]
    return coalesce(*cases)


def explode_by_report(
    records: DataFrame, reports: Sequence[Report] = SUITE, where: Column | None = None
) -> DataFrame:
    """Explode records to one row per report, adding `report_name`, `buyer_flag` and `time_value`.

    A record that does not match `where` yields a single row, with nulls in those columns.
    """
    null_string = lit(None).cast("string")
    report_keys = array(
        *[
            struct(
                lit(report.name).alias("report_name"),
                (col(*report.flags) if report.flags else null_string).alias(
                    "buyer_flag"
                ),
                (col(report.period) if report.period else null_string).alias(
                    "time_value"
                ),
            )
            for report in reports
        ]
    )
    if where is not None:
        report_keys = when(where, report_keys)
    return records.select("*", inline_outer(report_keys))


def has_selected_flag(selection: Selection) -> Column:
    """Return a predicate that excludes unselected buyer flags from the sex and age reports only."""
    return case_by_report(
        lambda report: (
            col("buyer_flag").isin(selection.values(*report.flags))
            if report.flags
            else lit(True)
        )
    )


def suite_totals(
    records: DataFrame, selection: Selection = DESSERTS, strict: bool = False
) -> DataFrame:
    """Aggregate the totals for all five reports in the shared schema."""
    sales = drop_rejected(validate_sales(records, selection.matches()), strict)
    exploded = explode_by_report(sales).filter(has_selected_flag(selection))
    return exploded.groupBy(*SUITE_KEYS).agg(*sales_totals())


def with_named_dimensions(totals: DataFrame) -> DataFrame:
    """Map `time_value` and `buyer_flag` back to the four original dimension columns."""

    def column_for_report(report: Report, column: str) -> Column:
        return when(col("report_name") == report.name, col(column))

    return totals.select(
        "report_name",
        "category",
        "item_name",
        column_for_report(MONTH, "time_value").alias("sale_month"),
        column_for_report(HOUR, "time_value").alias("sale_hour"),
        column_for_report(SEX, "buyer_flag").alias("buyer_sex"),
        column_for_report(AGE, "buyer_flag").alias("buyer_age"),
        *TOTALS,
    )


def sales_report_suite(
    records: DataFrame, selection: Selection = DESSERTS, *, strict: bool = False
) -> DataFrame:
    """Return all five reports as one DataFrame, with nulls in each row's unused dimensions."""
    return with_named_dimensions(suite_totals(records, selection, strict))
