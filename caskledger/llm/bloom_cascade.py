"""Bloom filter cascade: exact set membership over a known key universe, in a few bits per member.

Based on Larisch et al., "CRLite" (2017). The first Bloom filter contains the members. The second
contains the first's false positives from the universe, the third the members that pass the second,
and so on until no false positives remain. The first level to reject a key decides its membership.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caskledger.storage.scratch import materialize

# Each hash halves the false positive rate. The first filter uses more hashes because it is probed
# with the whole universe.
_FIRST_HASHES, _LATER_HASHES = 10, 4
_BITS_PER_HASH = 1 / math.log(2)
# Multiplier of Knuth's 64-bit linear congruential generator, used to derive more hashes per key.
_HASH_MULTIPLIER = np.uint64(6364136223846793005)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> list[Broadcast] | None:
    """Build the filters that separate distinct ``members`` from all other keys in ``universe``.

    Both inputs have a single non-null ``key`` column. The universe is scanned once, and only keys
    that pass the first filter are shuffled. Each filter is sized from a row count before it is
    built. Return None if the combined size would exceed ``max_bytes``.
    """
    sc, levels = members.sparkSession.sparkContext, []
    included, excluded = members, universe
    for level in count():
        num_words = math.ceil(
            included.count() * _num_hashes(level) * _BITS_PER_HASH / 64
        )
        max_bytes -= 8 * num_words
        if not num_words or max_bytes < 0:
            return None if num_words else levels
        levels.append(sc.broadcast(_build_bloom_filter(included, level, num_words)))
        positives = _apply_bloom_filter(excluded, level, levels[-1])
        included, excluded = (
            materialize(positives if level else positives.subtract(members)),
            included,
        )


def contains(levels: Sequence[Broadcast], keys: Sequence[bytes]) -> np.ndarray:
    """Return a boolean membership mask for ``keys``. Only valid for keys in the universe."""
    keys = np.array(keys, object)
    levels_passed = np.zeros(len(keys), int)
    for level, bitset in enumerate(levels):
        undecided = levels_passed == level
        levels_passed[undecided] += _might_contain(keys[undecided], level, bitset.value)
    return levels_passed % 2 == 1


def _num_hashes(level: int) -> int:
    return _LATER_HASHES if level else _FIRST_HASHES


def _bit_positions(
    keys: Sequence[bytes], level: int, num_words: int
) -> Iterator[tuple]:
    """Yield the word indices and bit masks of ``keys`` for each of a filter's hash functions."""
    state = np.fromiter(map(xxh64_intdigest, keys, repeat(level)), np.uint64)
    for _ in range(_num_hashes(level)):
        state = state * _HASH_MULTIPLIER + 1
        yield (state >> 26 & 0xFFFFFFFF) % num_words, 1 << (state >> 58)


def _might_contain(keys: Sequence[bytes], level: int, bitset: np.ndarray) -> np.ndarray:
    return np.all(
        [
            bitset[word] & mask
            for word, mask in _bit_positions(keys, level, len(bitset))
        ],
        axis=0,
    )


def _apply_bloom_filter(keys: DataFrame, level: int, bitset: Broadcast) -> DataFrame:
    @F.arrow_udf("boolean")
    def passes_filter(batch: pa.Array) -> pa.Array:
        return pa.array(_might_contain(batch.to_pylist(), level, bitset.value))

    return keys.filter(passes_filter(F.col("key").cast("binary"))).distinct()


def _build_bloom_filter(keys: DataFrame, level: int, num_words: int) -> np.ndarray:
    """Build a Bloom filter of ``num_words`` 64-bit words from ``keys``, merged on the executors."""

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, mask in _bit_positions(
                batch["key"].to_pylist(), level, num_words
            ):
                yield pa.record_batch(
                    {"word": word.view(np.int64), "bit": mask.view(np.int64)}
                )

    positions = keys.select(F.col("key").cast("binary")).mapInArrow(
        compute_bit_positions, "word long, bit long"
    )
    merged = positions.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bitset.view(np.uint64)
