"""Versioned Parquet tables with atomic, idempotent commits.

Each change is a regular Spark write to a new directory, `data/_version=<n>`, followed by a small
commit record. Readers follow the latest commit, so they never see a partial write, and replaying
the last committed version is a no-op. Each table supports a single writer.
"""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from tillroll import files
from tillroll.operators.joins import broadcast_if_small
from tillroll.scratch import cached
from tillroll.sinks.tables import replace_output
from tillroll.sources.literals import empty_table

_MAX_BUCKETS = 4096


class CommitLog:
    """An append-only log of small JSON commit records, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def last_version(self) -> int:
        """Return the latest version, or -1. Binary search is safe as the log is append-only."""
        low, high = -1, 0
        while self._has(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def record(self, version: int) -> dict:
        """Read the commit record for `version`."""
        return json.loads(files.read_text(self._spark, self._file(version)))

    def commit(self, version: int, record: dict) -> None:
        """Append the next commit record."""
        files.publish_text(self._spark, self._file(version), json.dumps(record))

    def _has(self, version: int) -> bool:
        return files.exists(self._spark, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self._path}/{version}.json"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._data = f"{path}/data"
        self._log = CommitLog(spark, f"{path}/commits")

    def last_version(self) -> int:
        """Return the last committed version, or -1 if the table has never been written."""
        return self._log.last_version()

    def _folder(self, version: int) -> str:
        return f"{self._data}/_version={version}"

    def _scan(self, *paths: str) -> DataFrame:
        """Read `paths`, including the `_version` and, if present, `_bucket` partition columns."""
        schema = f"{self.schema}, _version bigint"
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*map(files.literal_pattern, paths))

    def _is_repeat(self, df: DataFrame, version: int) -> bool:
        latest = self.last_version()
        if version == latest:
            # A streaming query only commits its state once the batch is fully consumed.
            df.write.format("noop").mode("overwrite").save()
        elif version != latest + 1:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot take version {version}"
            )
        return version == latest


class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` as the given version."""
        if not self._is_repeat(df, version):
            replace_output(df.select(self.columns), self._folder(version), "parquet")
            self._log.commit(version, {})

    def read(self) -> DataFrame:
        """Read all committed rows, using partition pruning to skip later versions."""
        latest = self.last_version()
        df = self._scan(self._data) if latest >= 0 else self._scan()
        return df.filter(col("_version") <= latest).select(self.columns)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows appended in `version`."""
        return self._scan(self._folder(version)).select(self.columns)


class _LiveVersion(NamedTuple):
    """A live version. If compacted, has `buckets` and the first lookup key's min/max as strings."""

    version: int
    buckets: int = 0
    lowest: str | None = None
    highest: str | None = None


class KeyedTable(_VersionedTable):
    """A table where upserts replace all existing rows with the same key. Keys must be non-null.

    An upsert writes only the changed keys. Compaction is tiered: every `compact_every` versions
    are merged into one directory, as are every `compact_every` of those, and so on. This keeps the
    directory count low without frequent full rewrites. Compacted data is hash-partitioned on
    `lookup_by` (the full key by default) into buckets about the size of one version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        lookup_by: Sequence[str] | None = None,
        compact_every: int = 16,
    ):
        if compact_every < 2:
            raise ValueError("compaction needs at least two versions to merge")
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._lookup_by = list(lookup_by or key)
        self._compact_every = compact_every

    def live_versions(self) -> list[int]:
        """Return the versions in the current snapshot. Other version directories can be expired."""
        return [entry.version for entry in self._parts()]

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        return self._newest_rows(self._parts())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows matching `keys` on the `lookup_by` columns.

        Prunes buckets and shuffles only matching rows. `keys` is evaluated multiple times.
        """
        return self._newest_rows(self._parts(), keys.select(self._lookup_by))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        if self._is_repeat(df, version):
            return
        df = df.select(self.columns)
        live = self._parts()
        num_versions = self._merged_by(version)
        retained = [entry for entry in live if entry.version <= version - num_versions]
        if retained == live:
            replace_output(df, self._folder(version), "parquet")
            new_entry = _LiveVersion(version)
        else:
            with cached(df):
                unchanged = self._newest_rows(live[len(retained) :]).join(
                    df, self.key, "left_anti"
                )
                new_entry = self._merge(
                    df.unionByName(unchanged), version, min(num_versions, _MAX_BUCKETS)
                )
        self._log.commit(version, {"live": [*retained, new_entry]})

    def accumulate(self, increments: DataFrame, version: int) -> None:
        """Add `increments` to the stored totals, summing every non-key column."""
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        with cached(increments.select(self.columns)) as df:
            self.upsert(
                df.unionByName(self.lookup(df)).groupBy(self.key).agg(*sums), version
            )

    def _parts(self) -> list[_LiveVersion]:
        latest = self.last_version()
        return (
            [_LiveVersion(*entry) for entry in self._log.record(latest)["live"]]
            if latest >= 0
            else []
        )

    def _merged_by(self, version: int) -> int:
        """Return the number of versions compacted into `version`, including itself."""
        count = 1
        while (version + 1) % (count * self._compact_every) == 0:
            count *= self._compact_every
        return count

    def _bucket(self, num_buckets: int) -> Column:
        string_cols = [col(name).cast("string") for name in self._lookup_by]
        return pmod(xxhash64(*string_cols), num_buckets)

    def _merge(self, df: DataFrame, version: int, num_buckets: int) -> _LiveVersion:
        bucketed_df = df.withColumn("_bucket", self._bucket(num_buckets)).hint(
            "rebalance", "_bucket"
        )
        replace_output(bucketed_df, self._folder(version), "parquet", "_bucket")
        bounds = [
            agg_func(self._lookup_by[0]).cast("string") for agg_func in (F.min, F.max)
        ]
        return _LiveVersion(
            version,
            num_buckets,
            *self._scan(self._folder(version)).agg(*bounds).first(),
        )

    def _touched_folders(self, entry: _LiveVersion, keys: DataFrame) -> list[str]:
        key_field = keys.schema[self._lookup_by[0]]
        bounds = [
            lit(bound).cast(key_field.dataType)
            for bound in (entry.lowest, entry.highest)
        ]
        buckets_df = keys.filter(col(key_field.name).between(*bounds)).select(
            self._bucket(entry.buckets)
        )
        bucket_dirs = {
            f"_bucket={bucket}" for (bucket,) in buckets_df.distinct().collect()
        }
        path = self._folder(entry.version)
        return [
            f"{path}/{n}"
            for n in files.list_child_names(self.spark, path)
            if n in bucket_dirs
        ]

    def _newest_rows(
        self, entries: Sequence[_LiveVersion], keys: DataFrame | None = None
    ) -> DataFrame:
        scans = [
            self._scan(
                *(self._folder(entry.version) for entry in entries if not entry.buckets)
            )
        ]
        for entry in entries:
            if entry.buckets:
                full_scan_paths = [self._folder(entry.version)]
                paths = (
                    full_scan_paths
                    if keys is None
                    else self._touched_folders(entry, keys)
                )
                scans.append(self._scan(*paths).drop("_bucket"))
        df = reduce(lambda acc, scan: acc.unionByName(scan), scans)
        if entries and keys is not None:
            df = df.join(broadcast_if_small(keys), self._lookup_by, "left_semi")
        if len(entries) > 1:
            version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
            df = df.withColumn("_age", rank().over(version_window)).filter("_age = 1")
        return df.select(self.columns)


class SnapshotTable(_VersionedTable):
    """A table where each version is a full snapshot with commit metadata."""

    def read(self) -> tuple[DataFrame, dict]:
        """Return the latest snapshot and its commit metadata."""
        latest = self.last_version()
        if latest < 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(self._folder(latest)).select(self.columns), self._log.record(
            latest
        )

    def replace(self, df: DataFrame, metadata: dict) -> None:
        """Commit `df` and `metadata` as the next snapshot."""
        version = self.last_version() + 1
        replace_output(df.select(self.columns), self._folder(version), "parquet")
        self._log.commit(version, metadata)
