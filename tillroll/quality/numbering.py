"""Gap detection for receipt numbers, which come from one sequence shared by all stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, sequence, when

from tillroll.functions import sale_time
from tillroll.layout import FIELD_COUNT
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.records import parse_records


def missing_receipts(lines: DataFrame) -> DataFrame:
    """Find gaps between the 12-digit receipt numbers that appear on complete lines.

    `damaged_count` counts missing numbers that appear only on incomplete lines; the rest were never
    delivered. `sold_before` and `sold_after` are the nearest valid timestamps of the bounding
    receipts. Missing numbers are never enumerated, so a gap can be arbitrarily large.
    """
    is_complete = col("field_count") >= FIELD_COUNT
    is_present = col("present")
    receipts_df = (
        parse_records(lines)
        .filter(col("receipt_id").rlike(r"\A[0-9]{12}\z"))
        .withColumn("sold_at", when(is_complete, sale_time()))
        .groupBy(col("receipt_id").cast("bigint").alias("number"))
        .agg(
            bool_or(is_complete).alias("present"),
            F.min("sold_at").alias("earliest"),
            F.max("sold_at").alias("latest"),
        )
    )
    # Gap n starts at the nth present receipt number and ends at the next one (both exclusive).
    indexed_df = with_running_totals(
        receipts_df, [], ["number"], seen=is_present.cast("int")
    )
    gap_id = explode(sequence(col("seen") - is_present.cast("int"), col("seen")))
    is_start = is_present & (col("gap") == col("seen"))
    is_end = col("gap") < col("seen")

    def get_boundary_value(is_boundary: Column, column: str) -> Column:
        return F.max(when(is_boundary, col(column)))

    first = get_boundary_value(is_start, "number") + 1
    last = get_boundary_value(is_end, "number") - 1
    return (
        indexed_df.withColumn("gap", gap_id)
        .groupBy("gap")
        .agg(
            first.alias("first_missing"),
            last.alias("last_missing"),
            (last - first + 1).alias("missing_count"),
            count_if(~is_present).alias("damaged_count"),
            get_boundary_value(is_start, "latest").alias("sold_before"),
            get_boundary_value(is_end, "earliest").alias("sold_after"),
        )
        .filter(col("missing_count") > 0)
        .drop("gap")
    )
