"""Process a table of report requests, each for one slice, in a single pass over the lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions import category_field
from tillroll.operators.filters import drop_incomplete
from tillroll.operators.records import MEASURES, parse_records, parse_and_drop_invalid
from tillroll.operators.reports import TOTALS, sales_totals
from tillroll.operators.suite import (
    LINE_KEYS,
    SLICE_KEYS,
    SUITE_KEYS,
    case_by_report,
    explode_by_report,
)
from tillroll.plans.suite import ALL_BUYERS, suite_line
from tillroll.scratch import materialize
from tillroll.sinks.slices import TextLayout, write_report

UNANSWERED_FOLDER = "_unanswered"


def answer_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the report rows for each request, aggregating each distinct slice only once.

    A request with an unknown report, a missing category or a missing required flag yields no rows.
    """
    flag = case_by_report(
        lambda report: col("buyer_flag") if report.flags else lit(ALL_BUYERS)
    )
    valid_requests = requests.withColumn("buyer_flag", flag).dropna(subset=SLICE_KEYS)
    relevant = lines.join(
        valid_requests, category_field("raw_line") == col("category"), "left_semi"
    )
    sales = parse_and_drop_invalid(drop_incomplete(parse_records(relevant)), *MEASURES)
    totals = (
        explode_by_report(sales)
        .fillna(ALL_BUYERS, ["buyer_flag"])
        .join(valid_requests, list(SLICE_KEYS), "left_semi")
        .groupBy(*SUITE_KEYS)
        .agg(*sales_totals())
    )
    return totals.join(valid_requests, list(SLICE_KEYS)).select(
        "request_id", "report_name", *LINE_KEYS, *TOTALS
    )


def run_requests(lines: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with the results, partitioned by `request_id`, and return them.

    Requests that produced no rows are written to `<output>/_unanswered`.
    """
    results = materialize(answer_requests(lines, requests))
    write_report(results, output, TextLayout(("request_id",), LINE_KEYS, suite_line()))
    answered_ids = results.select("request_id").distinct()
    requests.join(answered_ids, "request_id", "left_anti").write.parquet(
        f"{output}/{UNANSWERED_FOLDER}"
    )
    return results.drop("report_name")
