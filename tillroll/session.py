"""SparkSession creation and configuration utilities."""

import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A best-selling item can account for a large share of rows, so split skewed join
    # partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parallel partition discovery only pays off for far more directories than a report has.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once, so tasks can import it without installation."""
    package_dir = Path(__file__).parent
    zip_path = Path(
        SparkFiles.getRootDirectory(), "library", f"{package_dir.name}-sources.zip"
    )
    if zip_path.exists() or not package_dir.is_dir():
        return
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(zip_path))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run independent jobs concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fixed_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily cap the shuffle partition count and disable adaptive query execution.

    Intended for iterative jobs whose steps have the same known size and must stay co-partitioned.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(max_partitions, shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.enabled": "false",
    }
    return session_settings(spark, settings)
