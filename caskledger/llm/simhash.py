"""Near-duplicate detection on SimHash fingerprints, using meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant within half that radius of
each. Every distinct fingerprint emits its half-radius Hamming ball, and shuffling by variant
co-locates all matching pairs. Fingerprints are deduplicated first, so the number of rows per
variant is bounded by the ball size regardless of duplicates: 65 for a radius of 2.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caskledger.llm.rows import (
    join_findings,
    apply_per_row,
    row_key,
    materialise_findings,
    to_utf8_bytes,
)
from caskledger.operators.components import find_connected_components
from caskledger.operators.joins import lookup_join
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize

_SEED = 42


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``radius`` are linked. The component id is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Null and empty
    texts have fingerprint zero and are linked like any other. Duplicate rows are preserved.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each connected component."""
    grouped_keys = _assign_components(docs, shingle_words, radius).groupBy(
        "key", F.expr("key = leader AS leads")
    )
    duplicates = materialise_findings(
        grouped_keys.count().filter("NOT leads OR count > 1"), F.lit(1)
    )
    deduplicated = join_findings(docs, duplicates, "anti")
    if not (duplicate_leaders := duplicates.filter("leads")).isEmpty():
        deduplicated = deduplicated.union(
            join_findings(docs, duplicate_leaders, "semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash (bitwise majority of shingle hashes). A short text forms one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def hamming_ball(num_bits: int, radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` of the low ``num_bits`` bits set."""
    bit_masks = [-(1 << bit) if bit == 63 else 1 << bit for bit in range(num_bits)]
    return [
        sum(masks)
        for distance in range(radius + 1)
        for masks in combinations(bit_masks, distance)
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return enough edges between distinct fingerprints within ``radius`` to preserve connectivity.

    Fingerprints that share a variant are paired only with the one nearest to that variant. If two
    are within ``radius`` via the variant, both also match the nearest one, so they stay connected.
    """
    masks = F.lit(np.array(hamming_ball(64, (radius + 1) // 2), np.int64))
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    variants = repartitioned.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask")
    nearest_mask = F.first("mask").over(
        Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    )
    candidates = variants.withColumn("nearest", nearest_mask)
    verified = candidates.filter(F.expr("bit_count(mask ^ nearest)").between(1, radius))
    return verified.selectExpr(
        "variant ^ mask AS one", "variant ^ nearest AS other"
    ).distinct()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its component's canonical key)."""
    fingerprint_col = apply_per_row(
        partial(fingerprint, shingle_words=shingle_words), pa.int64(), to_utf8_bytes()
    )
    fingerprints = materialize(
        docs.select(row_key(), fingerprint_col.alias("fingerprint"))
    )
    nulls_last = F.struct(F.isnull("key.doc_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )

    roots = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints.select("fingerprint"), radius)
    )
    components = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = components.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    leader_lookup = lookup_join(components, leaders, ["root"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"])
