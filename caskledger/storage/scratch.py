"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from caskledger.errors import LedgerError
from caskledger.session import concurrent_file_writers, session_setting
from caskledger.storage.files import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A Spark local property of the submitting thread, inherited by its child threads.
_TEMP_SCRATCH_KEY = "caskledger.passingScratch"

_run_folders: dict[str, OwnFolder] = {}
_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise LedgerError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory on shared storage."""
    parent = spark.sparkContext.getLocalProperty(_TEMP_SCRATCH_KEY) or _run_folder(
        spark
    )
    return f"{parent}/{label}-{uuid4().hex[:16]}"


def release_scratch() -> None:
    """Delete this run's scratch directories early. Call only once no DataFrame reads from them."""
    with _lock:
        while _run_folders:
            _run_folders.popitem()[1].discard()


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them."""
    sc = spark.sparkContext
    temp_dir = Folder(spark, _run_folder(spark)).new_subfolder("passing")
    previous_path = sc.getLocalProperty(_TEMP_SCRATCH_KEY)
    sc.setLocalProperty(_TEMP_SCRATCH_KEY, temp_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_SCRATCH_KEY, previous_path)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer real size statistics, so a join broadcasts
    the table only if it is actually below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files as soon as the job finishes.

    Otherwise they remain until garbage collection, and consecutive large steps can fill the disks.
    """
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(rows)


def materialize_partitioned(
    rows: DataFrame, partition_col: str, max_writers: int
) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_col`` to enable partition pruning.

    Each task keeps one file open per partition value, which avoids both a sort and a shuffle.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "table")
    with concurrent_file_writers(spark, max_writers):
        rows.write.parquet(path, partitionBy=partition_col)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def _run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _run_folders:
            _run_folders[checkpoint_dir] = Folder(spark, checkpoint_dir).new_subfolder(
                "caskledger"
            )
            _run_folders[checkpoint_dir].create_until_exit()
        return _run_folders[checkpoint_dir].path
