"""Join and union helpers that stay parallel under key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize

# Approximate number of right rows joined to each left row within one task.
_ROWS_PER_SLICE = 250
_SAMPLES_PER_SLICE = 8
# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS_SETTING = "spark.caskledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union replaces a full outer join of several aggregates with a single shuffle,
    and hot keys are partially aggregated before it.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(spark: SparkSession, rows: int) -> bool:
    return rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``rows`` is within the limit, else sort-merge."""
    return df.hint("broadcast" if fits_broadcast(df.sparkSession, rows) else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough; otherwise AQE splits the skewed partitions
    of ``rows``. AQE only does so when both sides come directly from a shuffle, which is not true
    of a lookup just grouped by the same keys. Null-safe equality hashes differently from the
    grouping and forces that shuffle, so it is used even when nulls must not match.
    """
    if not nulls_match:
        lookup = lookup.filter(reduce(and_, [F.col(key).isNotNull() for key in keys]))
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(lookup_keys[key])) for key in keys]
    )
    return rows.join(lookup.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner join where either side may have any number of rows per key.

    AQE splits only the left side of an outer join, and only by input bytes rather than output
    rows. Hot keys on the right are therefore salted into slices, and each left row is replicated
    to every slice of its key. Hot keys are detected by sampling, which affects the plan but never
    the result.
    """
    right = right.dropna(subset=list(keys))
    fraction = min(1.0, _SAMPLES_PER_SLICE / _ROWS_PER_SLICE)
    num_slices = F.ceil(F.count("*") / (fraction * _ROWS_PER_SLICE)).alias("_slices")
    hot_keys = (
        right.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_slices)
        .filter("_slices > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys), how)

    salt = F.zeroifnull(F.monotonically_increasing_id() % F.col("_slices"))
    # Materialize so that a task retry cannot assign a row to a different slice.
    salted_right = materialize(
        lookup_join(right, hot_keys, keys).withColumn("_slice", salt)
    )
    replicated_left = lookup_join(
        left, salted_right.select(*keys, "_slice").distinct(), keys, how
    )
    joined = replicated_left.repartition(get_shuffle_partitions(left)).join(
        salted_right, [*keys, "_slice"], how
    )
    return joined.drop("_slice", "_slices")
