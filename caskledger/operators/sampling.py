"""Deterministic stratified sampling without replacement."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join
from caskledger.storage.scratch import materialize


def sample_per_group(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly from each group, or all rows if the group is smaller.

    Each group is ordered by content hash bucket and then by content, and ``size`` ranks are sampled
    using the seed. Bucket counts identify the buckets containing those ranks, and only their rows
    are shuffled. The sample is therefore independent of input order and task retries. Duplicate
    rows are separate candidates, but are shuffled as counts rather than individually.
    """
    num_rows, num_groups = rows.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*keys))
    ).first()
    # This bucket count roughly balances the number of shuffled counters and shuffled rows.
    num_buckets = max(1, math.isqrt(size * num_rows // max(num_groups, 1)))
    bucketed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
    )
    bucket_keys = [*keys, "_bucket"]

    group_size = F.sum("count").over(Window.partitionBy(*keys))
    bucket_counts = (
        bucketed.groupBy(bucket_keys).count().withColumn("_rows", group_size)
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    ranks = _sample_distinct_ranks(F.xxhash64(F.lit(seed), *keys), F.col("_rows"), size)
    first_row_ranks = F.when(F.row_number().over(bucket_window) == 1, ranks)
    with_ranks = bucket_counts.withColumn("_ranks", first_row_ranks)
    with_ranks = with_ranks.withColumn("_ranks", F.first("_ranks").over(bucket_window))
    selected_buckets = materialize(
        _holding_ranks(with_ranks, bucket_window).select(*bucket_keys, "_ranks")
    )

    candidates = lookup_join(
        bucketed, selected_buckets, bucket_keys, "inner", nulls_match=True
    )
    row_counts = candidates.groupBy(*rows.columns, "_bucket", "_ranks").count()
    sampled = _holding_ranks(
        row_counts, Window.partitionBy(bucket_keys).orderBy(rows.columns)
    )
    return sampled.withColumn("_rank", F.explode("_ranks")).select(rows.columns)


def _sample_distinct_ranks(seed: Column, population: Column, size: int) -> Column:
    """Sample ``min(size, population)`` distinct ranks below ``population`` by Floyd's algorithm."""

    def sample_next_rank(selected: Column, max_rank: Column) -> Column:
        rank = F.pmod(F.xxhash64(seed, max_rank), max_rank + 1)
        is_duplicate = F.array_contains(selected, rank)
        return F.array_append(selected, F.when(is_duplicate, max_rank).otherwise(rank))

    max_ranks = F.sequence(F.greatest(population - size, F.lit(0)), population - 1)
    return F.aggregate(max_ranks, F.array().cast("array<long>"), sample_next_rank)


def _holding_ranks(counted: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Keep rows whose cumulative ``count`` range contains any ``_ranks``, rebased to its start."""
    offset = F.sum("count").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    relative_ranks = F.transform("_ranks", lambda rank: rank - F.col("_before"))
    ranks_in_range = F.filter(
        relative_ranks, lambda rank: rank.between(0, F.col("count") - 1)
    )
    with_offset = counted.withColumn("_before", F.zeroifnull(offset))
    return with_offset.withColumn("_ranks", ranks_in_range).filter("size(_ranks) > 0")
