"""Run one corpus query on a data folder: `python -m tillroll.llm <query> <data> <output>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll import files
from tillroll.llm import queries
from tillroll.session import build_session
from tillroll.sinks.tables import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tillroll.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=list(QUERIES), metavar="query", help="see below"
    )
    parser.add_argument("data_dir", help="a folder of <table>.parquet")
    parser.add_argument("output", help="the output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tillroll {args.query}")
    files.require_inputs_outside_output(spark, args.data_dir, args.output)
    write_table(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
