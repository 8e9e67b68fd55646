"""Spark session defaults and a helper for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
MAX_OPEN_FILES = 16

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("stintworks")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    Overlapping contexts are reference-counted across threads; the last to exit unsets the value.
    """
    ref_key = spark, name
    with _defaults_lock:
        use_default = (
            ref_key in _default_ref_counts or spark.conf.get(name, None) is None
        )
        if use_default:
            spark.conf.set(name, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that small jobs share the cluster.

    Results preserve the order of `items`. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
