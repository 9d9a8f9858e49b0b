"""Spark session setup and helpers for running jobs on a caller-owned session."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun more stages than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Keep one sketch per route in memory; Spark defaults to sort-based aggregation beyond 128 groups.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000"
}

# Applied unless the cluster or the caller has set them. These do not affect results.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Hub airports skew join keys. Split skewed partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SKETCH_AGGREGATION_SETTINGS,
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "airtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with this library's defaults. If omitted, `master` is set by spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to `repartition` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small jobs share the cluster.

    The actions inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
