"""Prefilter rows before a shuffle, using a Bloom filter stored as a DataFrame of bounded size.

This is a split-block filter, based on Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters" (2007): each hash selects one row and one bit in each of that row's longs. The filter is
built with a single aggregation and probed with a single broadcast join.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LANES, _LANE_BITS = 4, 6
# This load gives a false positive rate of about 1 in 300.
_HASHES_PER_BLOCK = 16
# Caps the bitset at 32 MB. Beyond 16 million hashes, the false positive rate rises instead.
_MAX_BLOCKS = 1 << 20


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, column: str, num_lookup_rows: int
) -> DataFrame:
    """Keep rows whose 64-bit hash in ``column`` appears in ``lookup``, plus some false positives.

    Follow with an exact join. ``num_lookup_rows`` only sizes the filter. Null hashes never match.
    """
    num_blocks = min(
        max(1, math.ceil(num_lookup_rows / _HASHES_PER_BLOCK)), _MAX_BLOCKS
    )
    block_id = F.shiftrightunsigned(column, _LANES * _LANE_BITS) % num_blocks
    lane_masks = {
        f"_lane{lane}": F.expr(
            f"shiftleft(1L, int((`{column}` >> {lane * _LANE_BITS}) & 63))"
        )
        for lane in range(_LANES)
    }
    bloom_filter = lookup.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(lane) for lane, mask in lane_masks.items())
    )
    all_bits_set = reduce(
        and_, (F.col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items())
    )
    return df.join(
        F.broadcast(bloom_filter), (block_id == F.col("_block")) & all_bits_set, "semi"
    )
