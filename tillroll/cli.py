"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.catalog import QUERIES
from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, SEX_FLAGS
from tillroll.models.buyers import buyer_age_model, buyer_sex_model
from tillroll.models.categories import item_category_model
from tillroll.models.demand import daily_demand_forecast
from tillroll.models.recommendations import basket_recommendations
from tillroll.operators.filters import Selection
from tillroll.operators.reports import REPORTS
from tillroll.plans.cleaning import run_cleaned_report, run_cleaning, run_repair
from tillroll.plans.incremental import IncrementalItemSales, SelectionChangedError
from tillroll.plans.loading import TypedReceipts, load_records, run_extract
from tillroll.plans.reports import run_report
from tillroll.plans.requests import run_requests
from tillroll.plans.resends import RecordTable
from tillroll.plans.suite import export_suite, resume_suite, run_suite
from tillroll.plans.tally import RejectedLinesError
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.quality import deliveries as delivery_checks
from tillroll.quality import reports as report_checks
from tillroll.session import build_session
from tillroll.sinks.tables import write_table
from tillroll.sketches.sampling import sample_receipts
from tillroll.sources.archive import unpack_files
from tillroll.sources.lines import (
    AmbiguousFileError,
    delivered_file_name,
    read_lines,
    read_numbered_lines,
    fixed_file_splits,
)
from tillroll.sources.tables import TABLE_SCHEMAS
from tillroll.streaming.monitoring import (
    CleanRecordsStream,
    FeedHealthStream,
    PriceAlertStream,
)
from tillroll.streaming.receipts import ReceiptTotalsStream, ReceiptUpsertStream
from tillroll.streaming.sales import (
    HourlySalesStream,
    ItemSalesStream,
    ReportSuiteStream,
    TrendingItemsStream,
)

CHECKS = {
    "quality": delivery_checks.file_quality_summary,
    "overlaps": delivery_checks.overlapping_files,
    "late": delivery_checks.late_delivered_sales,
    "strict": report_checks.strict_report_check,
    "unflagged": report_checks.report_reconciliation,
    "redelivered": report_checks.item_sales_without_redeliveries,
}
MODELS = {
    "buyer-sex": buyer_sex_model,
    "buyer-age": buyer_age_model,
    "item-category": item_category_model,
    "demand": daily_demand_forecast,
    "suggestions": basket_recommendations,
}
ARGUMENTS = {
    "report": {"choices": list(REPORTS), "help": "the breakdown"},
    "input": {"help": "receipt text: a file, a folder or a pattern"},
    "records": {"help": "a Parquet table with the 20 text columns"},
    "catalog": {"help": "the product catalog, as Parquet"},
    "requests": {"help": "the report requests, as Parquet"},
    "resends": {"help": "the resent receipts, as Parquet"},
    "cleaned": {"help": "the folder for the cleaned records"},
    "table": {"help": "the folder of the stored table"},
    "aside": {"help": "the folder for ignored resends and skipped lines"},
    "inbox": {"help": "the folder to watch"},
    "output": {"help": "the output folder"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "see the command `list`",
    },
    "check": {"choices": list(CHECKS), "help": "what to look for"},
    "archive": {"help": "archived lines with file name and byte offset, as Parquet"},
    "model": {"choices": list(MODELS), "help": "what to predict"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day not to learn from, YYYY-MM-DD",
    },
    "load_no": {
        "type": int,
        "help": "counted from 1; a number that was loaded adds nothing",
    },
    "data_dir": {"help": "a folder of <table>.parquet"},
    "--categories": {
        "nargs": "+",
        "default": DESSERT_CATEGORIES,
        "help": "default: desserts",
    },
    "--sexes": {"nargs": "+", "default": SEX_FLAGS, "help": "default: 1 2"},
    "--ages": {"nargs": "+", "default": AGE_FLAGS, "help": "default: 1 2 3 4"},
    "--strict": {
        "action": "store_true",
        "help": "fail on lines that cannot be counted",
    },
    "--quoted": {"action": "store_true", "help": "read the lines as quoted CSV"},
    "--run-id": {"help": "record progress under this name, and resume from it"},
    "--create-from": {
        "help": "the records to start from if the table does not exist yet"
    },
    "--rate": {
        "type": float,
        "default": 0.1,
        "help": "each receipt's chance; default: 0.1",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed draws the same receipts",
    },
    "--publish-to": {"help": "also keep report folders current here"},
    "--export-to": {"help": "afterwards, store the whole table here as plain Parquet"},
    "--forget-after": {
        "help": "bound the state; set aside messages this late, such as '7 days'"
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--max-files-per-batch": {"type": int, "help": "default: all that have arrived"},
    "--state-partitions": {"type": int, "help": "default: the shuffle partitions"},
}
INPUT_ARGS = (
    "input",
    "records",
    "catalog",
    "requests",
    "resends",
    "inbox",
    "table",
    "data_dir",
)
OUTPUT_ARGS = ("output", "export_to")
SELECTION_ARGS = ("--categories", "--sexes", "--ages")
STREAM_ARGS = (
    "inbox",
    "table",
    "--every",
    "--max-files-per-batch",
    "--state-partitions",
    "--export-to",
)
STREAM_JOBS = {
    "suite": (ReportSuiteStream, (*SELECTION_ARGS, "--publish-to")),
    "item-sales": (ItemSalesStream, ("--categories", "--forget-after")),
    "hourly-sales": (HourlySalesStream, ("--forget-after",)),
    "trending": (TrendingItemsStream, ("--categories", "--forget-after")),
    "clean": (CleanRecordsStream, ("--forget-after",)),
    "price-alerts": (PriceAlertStream, ("catalog", "--forget-after")),
    "feed-health": (FeedHealthStream, ("--forget-after",)),
    "receipt-totals": (ReceiptTotalsStream, ("--forget-after",)),
    "receipt-upserts": (ReceiptUpsertStream, ("--forget-after",)),
}
USER_ERRORS = (
    AmbiguousFileError,
    FileExistsError,
    FileNotFoundError,
    RejectedLinesError,
    SelectionChangedError,
)

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand with its `ARGUMENTS` keys. The handler's docstring is its help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("report", "report", "input", "output", *SELECTION_ARGS, "--strict", "--quoted")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write one sales report, partitioned by category and buyer flag."""
    options = {"strict": args.strict, "quoted": args.quoted}
    run_report(
        spark,
        args.input,
        args.output,
        REPORTS[args.report],
        _selection(args),
        **options,
    )


@command("suite", "input", "output", *SELECTION_ARGS, "--strict", "--run-id")
def _suite(spark: SparkSession, args: Namespace) -> None:
    """Write the item, month, hour, sex and age reports from one pass over the input."""
    if args.run_id:
        lines = read_lines(spark, args.input)
        resume_suite(
            lines, args.output, args.run_id, _selection(args), strict=args.strict
        )
    else:
        run_suite(spark, args.input, args.output, _selection(args), strict=args.strict)


@command("export", "records", "output", *SELECTION_ARGS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the five reports from a stored record table."""
    export_suite(
        _read_parquet_table(spark, "receipt_rows", args.records),
        args.output,
        _selection(args),
    )


@command("requests", "input", "requests", "output")
def _requests(spark: SparkSession, args: Namespace) -> None:
    """Process a table of report requests."""
    requests = _read_parquet_table(spark, "report_requests", args.requests)
    run_requests(read_lines(spark, args.input), requests, args.output)


@command("clean", "input", "output")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Add line numbers, drop incomplete records and normalize item names."""
    run_cleaning(spark, args.input, args.output)


@command("clean-report", "report", "input", "cleaned", "output", *SELECTION_ARGS)
def _clean_report(spark: SparkSession, args: Namespace) -> None:
    """Clean the input and report on the cleaned records."""
    report = REPORTS[args.report]
    run_cleaned_report(
        spark, args.input, args.cleaned, args.output, report, _selection(args)
    )


@command("repair", "input", "catalog", "output")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Fill in missing categories from the product catalog."""
    catalog = _read_parquet_table(spark, "product_catalog", args.catalog)
    with fixed_file_splits(spark):
        run_repair(read_numbered_lines(spark, args.input), catalog, args.output)


@command("check", "check", "input", "output")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Run a data quality check on receipt files before reporting and write results as Parquet."""
    lines = read_lines(spark, args.input).withColumn(
        "file_name", delivered_file_name("file_path")
    )
    write_table(CHECKS[args.check](lines), args.output)


@command("restore", "archive", "output")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore receipt files from an archive table into a new folder."""
    unpack_files(_read_parquet_table(spark, "receipt_text", args.archive), args.output)


@command("parse", "input", "output")
def _parse(spark: SparkSession, args: Namespace) -> None:
    """Store every line, unchanged, as a row of 20 string columns."""
    load_records(spark, args.input, args.output)


@command("load", "input", "table", "--export-to")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Validate new files and append them to a typed table partitioned by month."""
    table = TypedReceipts(spark, args.table)
    table.load(args.input)
    _export_table(table.read, args)


@command("warehouse", "input", "table", "load_no", "--export-to")
def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load files into a sales star schema. The export contains totals per product."""
    warehouse = SalesWarehouse(spark, args.table)
    warehouse.load(read_lines(spark, args.input), args.load_no)
    _export_table(warehouse.product_totals, args)


@command("increment", "input", "table", "--categories", "--export-to")
def _increment(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored monthly item report from unprocessed files."""
    table = IncrementalItemSales(spark, args.table, _selection(args))
    table.update(args.input)
    _export_table(table.read, args)


@command("merge", "resends", "table", "aside", "--create-from", "--export-to")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrected, voided and new receipts into a record table."""
    table = RecordTable(spark, args.table)
    if args.create_from and not table.exists():
        table.create(_read_parquet_table(spark, "receipt_rows", args.create_from))
    table.merge(_read_parquet_table(spark, "receipt_resends", args.resends), args.aside)
    _export_table(table.read, args)


@command("compact", "table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the merged resends into a record table to speed up reads."""
    RecordTable(spark, args.table).compact()


@command("extract", "records", "output", *SELECTION_ARGS)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the records for the selected categories and buyers, with only the report columns."""
    run_extract(
        _read_parquet_table(spark, "receipt_rows", args.records),
        args.output,
        _selection(args),
    )


@command("sample", "records", "output", "--rate", "--seed")
def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a reproducible sample of whole receipts."""
    records = _read_parquet_table(spark, "receipt_rows", args.records)
    write_table(sample_receipts(records, args.rate, args.seed), args.output)


@command("predict", "model", "records", "cutoff", "output")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Train on sales before the cutoff date and write the predictions as Parquet."""
    records = _read_parquet_table(spark, "receipt_rows", args.records)
    write_table(MODELS[args.model](records, args.cutoff), args.output)


@command("query", "query", "data_dir", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and write its result as Parquet."""
    write_table(QUERIES[args.query](spark, args.data_dir), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    options = {}
    if "categories" in args:
        options["selection"] = _selection(args)
    if "publish_to" in args:
        options["publish_to"] = args.publish_to
    if "catalog" in args:
        options["catalog"] = _read_parquet_table(spark, "product_catalog", args.catalog)
    job = args.job(spark, args.table, **options)
    job.forget_after = getattr(args, "forget_after", None)
    query = job.start(
        args.inbox, args.every, args.max_files_per_batch, args.state_partitions
    )
    query.awaitTermination()
    _export_table(job.read, args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tillroll", description="Till receipt analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        _add_parser(commands, name, handler, arguments).set_defaults(run=handler)
    stream_parser = commands.add_parser(
        "stream", help="Run a stream job on a watched folder."
    )
    jobs = stream_parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in STREAM_JOBS.items():
        _add_parser(jobs, name, job, (*STREAM_ARGS, *arguments)).set_defaults(
            run=_stream, job=job
        )
    commands.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        width = max(map(len, QUERIES))
        for name, query in QUERIES.items():
            print(f"{name:<{width}}  {_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillroll {args.command}")
    try:
        for output in _get_arg_values(args, OUTPUT_ARGS):
            files.require_inputs_outside_output(
                spark, _get_arg_values(args, INPUT_ARGS), output
            )
        args.run(spark, args)
    except USER_ERRORS as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def _add_parser(
    subparsers, name: str, handler: object, arguments: Sequence[str]
) -> ArgumentParser:
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(handler), description=handler.__doc__
    )
    for argument in arguments:
        parser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _export_table(read_table: Callable[[], DataFrame], args: Namespace) -> None:
    if args.export_to:
        write_table(read_table(), args.export_to)


def _get_arg_values(args: Namespace, names: Sequence[str]) -> list[str]:
    return [value for name in names if (value := getattr(args, name, None))]


def _selection(args: Namespace) -> Selection:
    names = [argument.removeprefix("--") for argument in SELECTION_ARGS]
    return Selection(**{name: getattr(args, name) for name in names if name in args})


def _read_parquet_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
