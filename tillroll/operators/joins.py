"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from tillroll.functions import seconds_since_epoch

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
HOT_KEYS = 10_000

_BYTES_PER_CELL = 16


def fits_broadcast(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Estimate whether a materialised table of string and numeric columns fits in a broadcast."""
    row_bytes = lit(_BYTES_PER_CELL * len(table.columns))
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised table if it fits within `limit_bytes`.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    return broadcast(table) if fits_broadcast(table, limit_bytes) else table


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a materialised lookup table with unique keys and a `rows` count column.

    If the table is too large, only its `HOT_KEYS` most frequent keys are broadcast. No other key
    can account for more than 1 / `HOT_KEYS` of the rows, so a shuffle join is safe for the rest.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    hot_lookup = broadcast(table.orderBy(desc("rows"), key).limit(HOT_KEYS))
    cold_rows = rows.join(hot_lookup, key, "left_anti")
    return rows.join(hot_lookup, key).unionByName(cold_rows.join(table, key, how))


def join_totals(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on `key`, keeping the join eligible for AQE skew handling.

    AQE splits skewed partitions only if both sides come directly from a shuffle, but a plain join
    would reuse the aggregate's partitioning. Wrapping the key in a struct forces a new shuffle.
    """
    wrapped = [side.withColumn("_key", struct(key)) for side in (rows, totals)]
    return wrapped[0].join(wrapped[1].drop(key), "_key", how).drop("_key")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 64
) -> DataFrame:
    """Left-join `table`, salting each key into `salts` buckets by a high-cardinality column.

    Use this for hot keys that AQE cannot split: in stateful streams, where it is disabled, and
    in joins with small inputs but a large output.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    probe_time: str,
    event_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each probe row to the latest event with its key, at most `tolerance_seconds` earlier.

    Times are `timestamp_ntz` in whole seconds. Ties on event time are broken by the greatest
    values in the remaining columns. Unmatched probes get nulls. `probes` is scanned several
    times, so it should be materialised.

    To avoid a range join, both sides are reduced to one row per key and second, then assigned to
    time buckets as wide as the tolerance. A match must be in the probe's bucket or the previous
    one, so the probe is added to both window partitions and keeps the later match. Events in
    other buckets are filtered out first, at the scan if the probes can be broadcast.
    """
    on = list(on)
    payload = [
        event_time,
        *(name for name in events.columns if name not in (*on, event_time)),
    ]
    has_probe = col("_probed")
    bucket_seconds = max(tolerance_seconds, 1)
    bucket = floor(seconds_since_epoch(probe_time) / bucket_seconds)
    probe_buckets = probes.select(
        *on, explode(array(bucket, bucket - 1)).alias("_span")
    )
    events = events.withColumn(
        "_span", floor(seconds_since_epoch(event_time) / bucket_seconds)
    )
    timeline = (
        events.join(broadcast_if_small(probe_buckets), [*on, "_span"], "left_semi")
        .select(
            col(event_time).alias(probe_time), *on, struct(*payload).alias("_event")
        )
        .unionByName(probes.select(probe_time, *on), allowMissingColumns=True)
        # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
        .groupBy(probe_time, *on)
        .agg(
            F.max("_event").alias("_event"), bool_or(isnull("_event")).alias("_probed")
        )
        .withColumn("_back", explode(sequence(lit(0), has_probe.cast("int"))))
        .withColumn("_span", bucket - col("_back"))
    )
    running_window = (
        Window.partitionBy("_span", *on)
        .orderBy(probe_time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lag_seconds = seconds_since_epoch(probe_time) - seconds_since_epoch(
        col("_match")[event_time]
    )
    matches = (
        timeline.withColumn(
            "_match", last("_event", ignorenulls=True).over(running_window)
        )
        .filter(has_probe & (lag_seconds <= tolerance_seconds))
        .groupBy(*on, probe_time)
        .agg(F.max("_match").alias("_match"))
        .select(*on, probe_time, "_match.*")
    )
    return probes.join(matches, [*on, probe_time], "left")
