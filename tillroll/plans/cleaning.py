"""Data cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import files
from tillroll.files import Paths
from tillroll.functions import is_complete
from tillroll.layout import FIELDS
from tillroll.operators.cleaning import clean_lines, rejected_records, repair_records
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.reports import ITEM, Report
from tillroll.plans.reports import run_report
from tillroll.plans.tally import REJECTED_FOLDER
from tillroll.scratch import cached
from tillroll.sinks.records import write_records
from tillroll.sinks.tables import write_table
from tillroll.sources.lines import read_lines_with_matches, fixed_file_splits


def run_cleaning(spark: SparkSession, input_path: Paths, output: str) -> None:
    """Overwrite `output` with the complete records, numbered and with normalized item names.

    Dropped lines are written to `<output>/_rejected` with their file, line number and field count.
    """
    files.require_inputs_outside_output(spark, input_path, output)
    with fixed_file_splits(spark):
        lines, incomplete = read_lines_with_matches(
            spark, input_path, ~is_complete("raw_line")
        )
        write_records(clean_lines(lines), output)
    rejected_records(incomplete).write.parquet(f"{output}/{REJECTED_FOLDER}")


def run_cleaned_report(
    spark: SparkSession,
    input_path: Paths,
    cleaned_output: str,
    report_output: str,
    report: Report = ITEM,
    selection: Selection = DESSERTS,
) -> None:
    """Clean the files and, only if that succeeds, run the report on the cleaned output.

    Names that differ only in internal whitespace are grouped as one item.
    """
    run_cleaning(spark, input_path, cleaned_output)
    run_report(
        spark, files.literal_pattern(cleaned_output), report_output, report, selection
    )


def run_repair(numbered_lines: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Repair incomplete lines from the catalog, write them to `<output>/repaired` and return them.

    Lines that cannot be repaired are written to `<output>/unrepaired`.
    """
    with cached(repair_records(numbered_lines, catalog)) as records:
        unrepaired = records.filter(~col("repaired")).drop("repaired", *FIELDS)
        write_table(unrepaired, f"{output}/unrepaired")
        repaired = records.filter("repaired").select("file_name", "line_no", *FIELDS)
        return write_table(repaired, f"{output}/repaired")
