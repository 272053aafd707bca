"""Skew detection: find groups that are too large for a single task.

Keys are counted in hash buckets that far outnumber the shuffle partitions. This reads only the key
columns and shuffles only counters, regardless of key cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group of up to this many rows is never worth splitting.
HOT_GROUP_SETTING = "spark.caskledger.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000
# Target number of rows for each task to group and sort after ``aggregate_colocated``.
TASK_ROWS_SETTING = "spark.caskledger.taskRows"
DEFAULT_TASK_ROWS = 500_000

_BUCKETS_PER_TASK = 16
_MIN_TASKS = 8
# Use several salts per task's worth of rows, since multiple salts can hash to the same partition.
_SALTS_PER_TASK_SHARE = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of ``_MIN_TASKS``."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
    )


def has_hot_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than a single shuffle task should process."""
    return bool(_find_hot_buckets(df, keys))


def aggregate_colocated(
    df: DataFrame, keys: Sequence[str], grain: Sequence[str]
) -> DataFrame:
    """Sum all other columns by ``keys`` and ``grain``, partitioning the result by ``keys``.

    Downstream aggregations and windows within a key need no further shuffle. The partition count
    scales with the row count to keep partition size steady. Hot keys are pre-aggregated.
    """

    def sum_measures(input_df: DataFrame) -> DataFrame:
        measures = (name for name in df.columns if name not in (*keys, *grain))
        return input_df.groupBy(*keys, *grain).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    spark = df.sparkSession
    bucket_sizes = _bucket_sizes(df, keys)
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = max(
        math.ceil(sum(bucket_sizes.values()) / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    if hot_buckets := _filter_oversized_buckets(df, bucket_sizes):
        is_hot = _hash_bucket(df, keys).isin(list(hot_buckets))
        df = df.filter(~is_hot).unionByName(sum_measures(df.filter(is_hot)))
    return sum_measures(df.repartition(num_partitions, *keys))


def compute_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression over ``keys`` for the number of salts per key; 1 for most keys."""
    hot_buckets = _find_hot_buckets(df, keys)
    if not hot_buckets:
        return F.lit(1)
    salt_counts = [
        math.ceil(skew_ratio * _SALTS_PER_TASK_SHARE)
        for skew_ratio in hot_buckets.values()
    ]
    salts_by_bucket = F.map_from_arrays(F.lit(list(hot_buckets)), F.lit(salt_counts))
    return F.coalesce(salts_by_bucket[_hash_bucket(df, keys)], F.lit(1))


def _find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    return _filter_oversized_buckets(df, _bucket_sizes(df, keys))


def _bucket_sizes(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    # Safe to collect: a fixed number of rows per shuffle partition.
    return dict(df.groupBy(_hash_bucket(df, keys)).count().collect())


def _filter_oversized_buckets(
    df: DataFrame, bucket_sizes: dict[int, int]
) -> dict[int, float]:
    """Map each bucket above the per-task row threshold to its size-to-threshold ratio."""
    min_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    threshold = max(
        min_threshold, sum(bucket_sizes.values()) / get_shuffle_partitions(df)
    )
    return {
        bucket: size / threshold
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*keys), F.lit(get_shuffle_partitions(df) * _BUCKETS_PER_TASK)
    ).cast("int")
