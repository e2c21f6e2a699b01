"""A monthly item report that is updated incrementally by processing only new files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillroll import files
from tillroll.files import Paths
from tillroll.operators.filters import DESSERTS, Selection
from tillroll.operators.reports import (
    MONTH,
    TOTALS,
    drop_rejected,
    sales_totals,
    validate_sales_lines,
)
from tillroll.sinks.versioned import KeyedTable
from tillroll.sources.deliveries import FileLedger
from tillroll.sources.lines import delivered_file_name, read_lines

_SCHEMA = (
    "category string, item_name string, sale_month string, "
    "total_count bigint, total_price bigint, file_count bigint"
)


class SelectionChangedError(ValueError):
    """Raised when the selected categories differ from those of the stored report."""


class IncrementalItemSales:
    """Running units, revenue and source file count per category, item and month of the year."""

    def __init__(self, spark: SparkSession, path: str, selection: Selection = DESSERTS):
        self._spark = spark
        self._selection = selection
        self._categories_file = f"{path}/categories.json"
        self._ledger = FileLedger(spark, f"{path}/ledger")
        self._totals = KeyedTable(spark, f"{path}/totals", _SCHEMA, MONTH.keys)

    def update(self, input_path: Paths) -> None:
        """Merge new files into the totals. Processed files are skipped by name, without a read.

        Totals are committed under the delivery number, so a restart cannot double-count them.
        The first update pins the categories, because earlier files are never reprocessed.
        """
        self._require_same_categories()
        for delivery in self._ledger.deliveries(input_path):
            lines = read_lines(self._spark, delivery.paths)
            self._totals.accumulate(self._sums(lines), delivery.number)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._totals.read()

    def _require_same_categories(self) -> None:
        requested = sorted(self._selection.values("category"))
        if not files.exists(self._spark, self._categories_file):
            files.publish_text(
                self._spark, self._categories_file, json.dumps(requested)
            )
        stored = json.loads(files.read_text(self._spark, self._categories_file))
        if stored != requested:
            raise SelectionChangedError(
                f"this report counts {stored}; start another for {requested}"
            )

    def _sums(self, lines: DataFrame) -> DataFrame:
        sales = drop_rejected(validate_sales_lines(lines, self._selection))
        file_totals = sales.groupBy(*MONTH.keys, "file_path").agg(*sales_totals())
        return file_totals.groupBy(*MONTH.keys).agg(
            *[F.sum(name).alias(name) for name in TOTALS],
            count_distinct(delivered_file_name("file_path")).alias("file_count"),
        )
