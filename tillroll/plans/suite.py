"""Resumable suite job that generates all five reports in one run."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tillroll import files
from tillroll.files import Paths
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.reports import TOTALS, Report, validate_sales_lines
from tillroll.operators.suite import (
    LINE_KEYS,
    SLICE_KEYS,
    SUITE,
    SUITE_KEYS,
    SuiteSlice,
    fill_missing_slices,
    has_selected_flag,
    case_by_report,
    explode_by_report,
    list_suite_slices,
    suite_totals,
)
from tillroll.plans.reports import line_schema
from tillroll.plans.tally import AggregationResult, tally
from tillroll.session import run_concurrently
from tillroll.sinks.slices import (
    TextLayout,
    slices_to_dataframe,
    read_rows,
    replace_slices,
    tab_separated_line,
)
from tillroll.sinks.versioned import CommitLog
from tillroll.sources.lines import read_lines

# Placeholder partition value for reports that have no buyer flag.
ALL_BUYERS = "all"


def run_suite(
    spark: SparkSession,
    input_path: Paths,
    output: str,
    selection: Selection = DESSERTS,
    *,
    strict: bool = False,
) -> None:
    """Overwrite every selected slice of the five reports in a single all-or-nothing write."""
    with tally_suite(read_lines(spark, input_path), selection) as result:
        if strict:
            result.fail_on_rejects()
        run_concurrently(
            spark,
            lambda: write_suite(result.totals, output, list_suite_slices(selection)),
            lambda: result.set_rejects_aside(
                output, _selected_categories(spark, selection)
            ),
        )


def resume_suite(
    lines: DataFrame,
    output: str,
    run_id: str,
    selection: Selection = DESSERTS,
    reports: Sequence[Report] = SUITE,
    *,
    strict: bool = False,
) -> list[SuiteSlice]:
    """Start or resume the run `run_id` and return the slices written by this call.

    Each report's slices are recorded in the commit log after they are written. Existing output
    for an uncommitted slice is overwritten.
    """
    run_folder = files.partition_folder("run", run_id)
    commit_log = CommitLog(lines.sparkSession, f"{output}/_finished/{run_folder}")
    committed = {
        SuiteSlice(*values)
        for version in range(commit_log.last_version() + 1)
        for values in commit_log.record(version)["slices"]
    }
    pending_by_report = {
        report: slices
        for report in reports
        if (
            slices := [
                s for s in list_suite_slices(selection, [report]) if s not in committed
            ]
        )
    }
    if not pending_by_report:
        return []
    with tally_suite(lines, selection, list(pending_by_report)) as result:
        if strict:
            result.fail_on_rejects()
        result.set_rejects_aside(
            output, _selected_categories(lines.sparkSession, selection)
        )
        for slices in pending_by_report.values():
            write_suite(result.totals, output, slices)
            commit_log.commit(commit_log.last_version() + 1, {"slices": slices})
    return [s for slices in pending_by_report.values() for s in slices]


def export_suite(
    records: DataFrame, output: str, selection: Selection = DESSERTS
) -> DataFrame:
    """Write the five reports from a record table and return the numbered output lines.

    Null and empty item names, months and hours are grouped together because text output cannot
    distinguish them.
    """
    totals = suite_totals(
        records.fillna("", ["item_name", "sale_month", "sale_hour"]), selection
    )
    numbered_df = with_running_totals(totals, SLICE_KEYS, LINE_KEYS, line_no=lit(1))
    write_suite(numbered_df, output, list_suite_slices(selection))
    return numbered_df.select(*SLICE_KEYS, "line_no", suite_line().alias("report_line"))


@contextmanager
def tally_suite(
    lines: DataFrame, selection: Selection = DESSERTS, reports: Sequence[Report] = SUITE
) -> Iterator[AggregationResult]:
    """Yield the totals and rejected lines for several reports from one pass over raw lines."""
    validated_df = validate_sales_lines(lines, selection)
    exploded_df = explode_by_report(
        validated_df, reports, where=isnull("reject_reason")
    )
    with tally(exploded_df, SUITE_KEYS, ["category"], evidence=lines.columns) as result:
        yield replace(result, totals=result.totals.filter(has_selected_flag(selection)))


def write_suite(totals: DataFrame, output: str, slices: Sequence[SuiteSlice]) -> None:
    """Overwrite the partitions of the given slices with the matching rows of `totals`."""
    partitions = [
        s._replace(buyer_flag=ALL_BUYERS) if s.buyer_flag is None else s for s in slices
    ]
    layout = TextLayout(SLICE_KEYS, LINE_KEYS, suite_line())
    replace_slices(
        totals.fillna(ALL_BUYERS, ["buyer_flag"]), output, layout, partitions
    )


def read_suite(spark: SparkSession, output: str) -> DataFrame:
    """Read a stored suite using the schema shared by all five reports."""
    df = read_rows(spark, output, SLICE_KEYS, line_schema([*LINE_KEYS, *TOTALS]))
    flag = case_by_report(
        lambda report: col("buyer_flag") if report.flags else lit(None)
    )
    return df.withColumn("buyer_flag", flag)


def suite_manifest(
    spark: SparkSession, output: str, selection: Selection = DESSERTS
) -> DataFrame:
    """Return the row count, units and revenue for each slice of a stored suite."""
    slice_stats_df = (
        read_suite(spark, output)
        .groupBy(*SLICE_KEYS)
        .agg(
            count("*").alias("row_count"), *[F.sum(name).alias(name) for name in TOTALS]
        )
    )
    return fill_missing_slices(slice_stats_df, list_suite_slices(selection))


def suite_line() -> Column:
    """Format a row as a tab-separated line using its report's layout."""
    return case_by_report(
        lambda report: tab_separated_line(
            ["time_value" if name == report.period else name for name in report.line]
        )
    )


def _selected_categories(spark: SparkSession, selection: Selection) -> DataFrame:
    return slices_to_dataframe(
        spark, ["category"], [(name,) for name in selection.values("category")]
    )
