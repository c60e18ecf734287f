"""Spark session helpers and the configuration that the jobs rely on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JVM case mappings are sufficient here, and ICU's take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One generated method for all 68 columns of a record runs ten times slower than many short ones.
    "spark.sql.codegen.hugeMethodLimit": "2500",
    # A task holds several off-heap copies of an Arrow batch, and batches of long strings would reach 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One merge generates more classes than the default codegen cache holds, and later jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For jobs that materialize every step. Shuffle files would otherwise remain until garbage collection.
EAGER_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CONCURRENT_ACTIONS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("firmatlas")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**STARTUP_SETTINGS, **RUNTIME_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an externally created session without overriding explicitly set values."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that straggler tasks do not leave cores idle.

    Each action is submitted as soon as ``actions`` yields it and inherits the caller's job group.
    Results are returned in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings inside a ``with`` block and restore the previous values on exit."""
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
