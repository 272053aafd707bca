"""Exact distinct counts of sequential IDs, using bitmaps to avoid shuffling every ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_by_block(
    df: DataFrame, keys: Sequence[str], id_col: str, *aggs: Column
) -> DataFrame:
    """Count ``rows`` and distinct IDs (``numbers``) per group and 64-ID block, plus any ``aggs``.

    Each block is encoded as a 64-bit bitmap. Consecutive IDs share a partition, so partial
    aggregation reduces 64 rows to one before the shuffle.
    """
    bit = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    distinct_count = F.zeroifnull(F.bit_count(F.bit_or(bit)))
    blocks = df.groupBy(*keys, F.shiftright(id_col, 6).alias("block"))
    return blocks.agg(
        F.count("*").alias("rows"), distinct_count.alias("numbers"), *aggs
    )
