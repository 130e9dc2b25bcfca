"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correct results.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use, so existing session values take precedence.
PREFERRED_SETTINGS = {
    # Joins on hot customer, product or order keys rely on AQE splitting skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate rows compress so well that a skewed partition looks far smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Each Arrow batch has several off-heap copies, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Streaming state grows with the number of orders, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARQUET_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # As fast as Snappy on this data, at just over half the size.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Fits location and category dictionaries, while ID columns fall back to plain encoding early.
    "parquet.dictionary.page.size": str(128 * 2**10),
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session. Master and resources come from `spark-submit` or `settings`."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single job generates more classes than the default 100-entry codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Every reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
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


@contextmanager
def parquet_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the library's Parquet write settings temporarily, so later writes are unaffected."""
    with temporary_settings(spark, _PARQUET_SETTINGS):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few Spark actions concurrently, so none waits on another's straggler tasks."""
    # Apply the settings around the whole pool, or the first thread to finish would revert them.
    with parquet_settings(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run `job` concurrently over a small collection and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(job, item) for item in items]))
    )
