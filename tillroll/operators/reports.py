"""Item sales reports: units and revenue per item name, in six breakdowns.

Items are grouped by exact name, regardless of barcode. Revenue is the sum of the stored line
amounts, never price times units. Duplicate lines and returns are included, and groups that sum
to zero are kept. Months and hours are grouped as raw strings, across all years and dates.

Each report needs one scan and one shuffle of partial aggregates, for any number of categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when

from tillroll.functions import category_field
from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, FIELD_COUNT, SEX_FLAGS
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.records import parse_measures, parse_records

TOTALS = ("total_count", "total_price")


@dataclass(frozen=True)
class Report:
    """A report definition: buyer flag columns, optional time column and output line columns."""

    name: str
    flags: tuple[str, ...] = ()
    period: str | None = None
    line: tuple[str, ...] = ("item_name", *TOTALS)

    @property
    def slice_columns(self) -> tuple[str, ...]:
        """The columns that partition the output into one directory per slice."""
        return (*self.flags, "category")

    @property
    def line_keys(self) -> tuple[str, ...]:
        """The columns that identify and sort the lines within a slice."""
        return ("item_name", self.period) if self.period else ("item_name",)

    @property
    def keys(self) -> tuple[str, ...]:
        """All grouping columns."""
        return (*self.slice_columns, *self.line_keys)


ITEM = Report("item")
MONTH = Report("month", period="sale_month", line=("item_name", *TOTALS, "sale_month"))
HOUR = Report("hour", period="sale_hour", line=("item_name", "sale_hour", *TOTALS))
SEX = Report("sex", flags=("buyer_sex",))
AGE = Report("age", flags=("buyer_age",))
AGE_AND_SEX = Report("age_and_sex", flags=("buyer_age", "buyer_sex"))

REPORTS = {report.name: report for report in (ITEM, MONTH, HOUR, SEX, AGE, AGE_AND_SEX)}


def sales_totals() -> list[Column]:
    """Return the `total_count` and `total_price` aggregates: 64-bit sums of the parsed measures."""
    return [
        F.sum("item_count").alias("total_count"),
        F.sum("line_price").alias("total_price"),
    ]


def validate_sales(records: DataFrame, is_selected: Column) -> DataFrame:
    """Return the records relevant to a report, with integer measures and a `reject_reason`.

    The reason is null for valid records. Invalid numbers are flagged only on selected records.
    Malformed and incomplete lines are always flagged, since their intended values are unknown.
    """
    field_count = (
        col("field_count") if "field_count" in records.columns else lit(FIELD_COUNT)
    )
    relevant = records.filter(
        field_count.isNull() | (field_count < FIELD_COUNT) | is_selected
    )
    return parse_measures(relevant).withColumn(
        "reject_reason",
        when(field_count.isNull(), "malformed")
        .when(field_count < FIELD_COUNT, "incomplete")
        .when(isnull("item_count") | isnull("line_price"), "bad_number"),
    )


def validate_sales_lines(
    lines: DataFrame,
    selection: Selection = DESSERTS,
    flags: Sequence[str] = (),
    quoted: bool = False,
) -> DataFrame:
    """Parse and validate raw lines, first filtering out those clearly in unselected categories."""
    should_parse = coalesce(category_field("raw_line"), lit("")).isin(
        "", *selection.values("category")
    )
    if quoted:
        should_parse |= col("raw_line").contains('"')
    return validate_sales(
        parse_records(lines.filter(should_parse), quoted), selection.matches(*flags)
    )


def drop_rejected(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rejected records, or fail on the first one if `strict` is set."""
    is_valid = isnull("reject_reason")
    if strict:
        failure = raise_error(concat(lit("rejected record: "), "reject_reason"))
        is_valid = when(is_valid, True).otherwise(failure)
    return validated.filter(is_valid)


def sales_report(
    records: DataFrame,
    report: Report,
    selection: Selection = DESSERTS,
    strict: bool = False,
) -> DataFrame:
    """Compute the given report from records with string or integer measures."""
    sales = drop_rejected(
        validate_sales(records, selection.matches(*report.flags)), strict
    )
    totals = sales.groupBy(*report.keys).agg(*sales_totals())
    return totals.select(*report.slice_columns, *report.line)


def item_sales(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by category and item."""
    return sales_report(records, ITEM, Selection(categories), strict)


def item_sales_by_month(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by category, item and month of the year."""
    return sales_report(records, MONTH, Selection(categories), strict)


def item_sales_by_hour(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by category, item and hour of the day."""
    return sales_report(records, HOUR, Selection(categories), strict)


def item_sales_by_sex(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    sexes: Sequence[str] = SEX_FLAGS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by buyer sex, category and item, for the given `sexes` only."""
    return sales_report(records, SEX, Selection(categories, sexes=sexes), strict)


def item_sales_by_age(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    ages: Sequence[str] = AGE_FLAGS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by age band, category and item, for the given `ages` only."""
    return sales_report(records, AGE, Selection(categories, ages=ages), strict)


def item_sales_by_age_and_sex(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    ages: Sequence[str] = AGE_FLAGS,
    sexes: Sequence[str] = SEX_FLAGS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by age band, buyer sex, category and item."""
    return sales_report(
        records, AGE_AND_SEX, Selection(categories, sexes, ages), strict
    )
