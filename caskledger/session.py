"""Spark session setup for the CLI, and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# (session, config key) -> (original value, active override values).
_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``.

    If unset, the minimum number of file partitions is pinned to the current default parallelism.
    Otherwise it would vary with the executor count, and two scans of the same table could be
    partitioned differently.
    """
    builder = SparkSession.builder.appName("caskledger")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for actions run within the context, and restore it on exit.

    If contexts overlap across threads, the last one to exit restores the original value.
    """
    with _lock:
        original_value, active_values = _overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            [],
        )
        spark.conf.set(key, value)
        active_values.append(value)
        _overrides[spark, key] = original_value, active_values
    try:
        yield
    finally:
        with _lock:
            active_values.remove(value)
            if not active_values:
                del _overrides[spark, key]
            if (
                restored_value := active_values[-1] if active_values else original_value
            ) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored_value)


def concurrent_file_writers(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``max_partitions`` output partitions concurrently.

    Tasks that exceed the limit fall back to sort-based writes.
    """
    return session_setting(spark, _CONCURRENT_WRITERS_SETTING, str(max_partitions + 1))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use otherwise idle cores.

    The first failure cancels the others. Every action has ended by the time this returns or raises.
    """
    sc = spark.sparkContext
    job_tag = f"side-by-side-{uuid4().hex}"

    def run_tagged_job(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return job(item)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged_job), item)
            for item in items
        ]
        for completed in as_completed(futures):
            if error := completed.exception():
                # Cancel repeatedly, since an action may be between two of its Spark jobs.
                while wait(futures, timeout=1).not_done:
                    sc.cancelJobsWithTag(job_tag)
                raise error
    return [future.result() for future in futures]
