"""Dense surrogate keys without a global window."""

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.storage.scratch import materialize_with_metrics

# monotonically_increasing_id() stores the position within the partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
# With a bin available for every partition, the histogram never merges bins, so counts are exact.
_MAX_PARTITIONS = (1 << 31) - 1


def add_sorted_surrogate_key(df: DataFrame, key_col: str, first: int = 1) -> DataFrame:
    """Add a deterministic surrogate key to any DataFrame by sorting on all of its columns."""
    histogram = F.histogram_numeric("_partition", F.lit(_MAX_PARTITIONS))
    indexed, metrics = materialize_with_metrics(
        _with_partition_position(df.orderBy(df.columns)), sizes=histogram
    )
    partition_sizes = {
        int(partition): int(size) for partition, size in metrics["sizes"] or ()
    }
    return _assign_keys(indexed, partition_sizes, key_col, first)


def add_surrogate_key(df: DataFrame, key_col: str, first: int = 1) -> DataFrame:
    """Prepend a gapless surrogate key to rows read from storage, without shuffling them.

    One narrow pass counts each partition; a row's key is its position plus the row count of all
    preceding partitions. ``df`` must be a file scan with only filters and projections, so that
    every pass and task retry sees the same partitions; ``build_session`` ensures this also holds
    after executor loss. If the partitions still differ, some row's position exceeds its partition's
    count and the job fails rather than duplicating or skipping a key.
    """
    indexed = _with_partition_position(df)
    return _assign_keys(
        indexed, dict(indexed.groupBy("_partition").count().collect()), key_col, first
    )


def _with_partition_position(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.withColumns({"_partition": F.spark_partition_id(), "_position": position})


def _assign_keys(
    indexed: DataFrame, partition_sizes: dict[int, int], key_col: str, first: int
) -> DataFrame:
    # One size per partition, which bounds both the collected data and the literal in the plan.
    ordered_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0) + 1)
    )
    offsets = F.from_json(
        F.lit(json.dumps([*accumulate(ordered_sizes, initial=first)])), "array<long>"
    )
    key = F.get(offsets, "_partition") + F.col("_position")
    in_bounds = key < F.get(offsets, F.col("_partition") + 1)
    error = F.raise_error(
        F.lit(f"rows changed partitions while {key_col} was being assigned")
    )
    return indexed.select(
        F.when(in_bounds, key).otherwise(error).alias(key_col), *indexed.columns[:-2]
    )
