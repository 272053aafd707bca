"""Group sums, running sums and top-N rows for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join
from caskledger.storage.scratch import materialize


def add_group_sums(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], split: bool
) -> DataFrame:
    """Add each measure's group total to every row, using a window or, with ``split``, a join."""
    if not split:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: F.sum(col).over(window) for name, col in measures.items()}
        )
    # Materialize first: AQE does not split a skewed join that reuses an earlier join's partitioning.
    df = materialize(df)
    sums = df.groupBy(*keys).agg(
        *[F.sum(col).alias(name) for name, col in measures.items()]
    )
    return lookup_join(df, sums, keys, nulls_match=True)


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    split: bool,
) -> DataFrame:
    """Add each measure's running sum per group, sorted by ``order_by``, including the current row.

    Measures must not be null. Without ``split`` this is a plain window. With it (see
    ``has_hot_group``) rows are range-partitioned into even slices regardless of group boundaries;
    each slice is summed independently, then offset by the group's total in the preceding slices.
    """
    if not split:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(col).over(window) for name, col in measures.items()}
        )

    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    offset_cols = {name: f"_carried_{name}" for name in measures}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(slice_keys)
        .agg(
            *[
                F.sum(measures[name]).alias(offset_col)
                for name, offset_col in offset_cols.items()
            ]
        )
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    local_sums = add_running_sums(sliced, slice_keys, order_by, measures, split=False)
    # At most one row per slice to broadcast: only its first group can continue an earlier slice.
    joined = lookup_join(local_sums, F.broadcast(offsets), slice_keys, nulls_match=True)
    running_sums = {
        name: F.col(name) + F.coalesce(offset_col, F.lit(0))
        for name, offset_col in offset_cols.items()
    }
    return joined.withColumns(running_sums).drop("_slice", *offset_cols.values())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark also applies the row-number limit before the shuffle, so a group's task receives at most
    ``n`` rows from each upstream task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
