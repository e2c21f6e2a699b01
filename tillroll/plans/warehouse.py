"""A star schema of sales facts and dimensions, with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trunc, weekday, when

from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.reports import sales_totals
from tillroll.plans.loading import validate_records
from tillroll.scratch import borrowed_table
from tillroll.session import run_concurrently
from tillroll.sinks.versioned import AppendTable

# Natural key columns of each dimension.
DIMENSIONS = {
    "product": (
        "jan_code string, item_name string, maker string, category_code string, category string"
    ),
    "date": "sale_date date, month_start date, day_of_week int",
    "location": "store_location string",
    "buyer_group": "buyer_sex string, buyer_age string",
}
_SALE_SCHEMA = (
    "receipt_id string, sold_at timestamp_ntz, item_count int, line_price int"
)


class SalesWarehouse:
    """Sales `facts` (one row per valid line), `dimensions` and a quarantine table (`set_aside`).

    All tables are append-only and versioned by load number, and the fact table is committed last.
    Rerun an interrupted load to complete it.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_schema = ", ".join(f"{name}_key bigint" for name in DIMENSIONS)
        self.facts = AppendTable(
            spark, f"{path}/sales", f"{key_schema}, {_SALE_SCHEMA}"
        )
        self.set_aside = AppendTable(
            spark, f"{path}/set_aside", "raw_line string, reason string"
        )
        self.dimensions = {
            name: AppendTable(
                spark, f"{path}/{name}", f"{name}_key bigint, {schema}, first_load int"
            )
            for name, schema in DIMENSIONS.items()
        }

    def load(self, lines: DataFrame, load_no: int) -> None:
        """Append `raw_line` rows as the next load (1-based). A repeated load is a no-op."""
        version = load_no - 1
        last_version = self.facts.last_version()
        if not 0 <= version <= last_version + 1:
            raise ValueError(
                f"the next load is number {last_version + 2}, not {load_no}"
            )
        if version <= last_version:
            return
        with borrowed_table(self._stage(lines)) as staged_df:
            sales_df = staged_df.filter(isnull("reason"))
            run_concurrently(
                lines.sparkSession,
                partial(
                    self.set_aside.append, staged_df.dropna(subset="reason"), version
                ),
                *(
                    partial(self._add_members, name, sales_df, version)
                    for name in DIMENSIONS
                ),
            )
            for name, table in self.dimensions.items():
                dimension_df = broadcast_if_small(table.read().drop("first_load"))
                sales_df = sales_df.join(dimension_df, self._identity(name))
            self.facts.append(sales_df, version)

    def product_totals(self) -> DataFrame:
        """Return each product with its fact row count, units and revenue."""
        fact_count = count("*").alias("fact_count")
        totals_df = (
            self.facts.read().groupBy("product_key").agg(fact_count, *sales_totals())
        )
        return self.dimensions["product"].read().join(totals_df, "product_key")

    def _identity(self, dimension: str) -> list[str]:
        return self.dimensions[dimension].columns[1:-1]

    def _stage(self, lines: DataFrame) -> DataFrame:
        """Stage the columns needed by all target tables so each line is parsed only once."""
        sale_date = col("sold_at").cast("date")
        validated_df = validate_records(lines.fillna("", "raw_line")).withColumns(
            {
                "raw_line": when(col("reason").isNotNull(), col("raw_line")),
                "sale_date": sale_date,
                "month_start": trunc(sale_date, "month"),
                "day_of_week": weekday(sale_date) + 1,
            }
        )
        natural_keys = [
            column for name in DIMENSIONS for column in self._identity(name)
        ]
        fact_cols = self.facts.columns[len(DIMENSIONS) :]
        return validated_df.select("raw_line", "reason", *natural_keys, *fact_cols)

    def _add_members(self, dimension: str, sales_df: DataFrame, version: int) -> None:
        table = self.dimensions[dimension]
        natural_key = self._identity(dimension)
        surrogate_key = f"{dimension}_key"
        existing_df = table.read()
        new_df = (
            sales_df.select(natural_key)
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
        numbered_df = with_running_totals(new_df, [], natural_key, number=lit(1))
        new_cols = {
            surrogate_key: max_key + col("number"),
            "first_load": lit(version + 1),
        }
        table.append(numbered_df.withColumns(new_cols), version)
