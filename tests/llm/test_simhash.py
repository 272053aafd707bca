import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caskledger.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows, values

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def close_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= radius]


def near_duplicate_documents() -> list[tuple[int, str]]:
    rows = []
    for cluster in range(6):
        words = prose(cluster, 700).split()
        for variant in range(8):
            words[variant * 80] = f"edit{variant}"
            rows.append((100 * cluster + 8 - variant, " ".join(words)))
    return rows


def test_components_match_brute_force(spark, as_if_large):
    rows = (
        near_duplicate_documents()
        + edge_case_rows()
        + [(700 + i, "Same short text") for i in range(40)]
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(fingerprints, close_pairs(set(fingerprints), 2))
    assert any(len(component) > 2 for component in components)

    def expected_component_id(doc_fp: int) -> int | None:
        [component] = [component for component in components if doc_fp in component]
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in component and row[0] is not None
        ]
        return min(ids, default=None)

    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual],
        [
            (doc_id, doc_fp, expected_component_id(doc_fp))
            for (doc_id, _), doc_fp in zip(rows, fingerprints)
        ],
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("two Éggs"))).first()[0]
    assert fingerprint("TWO \n Éggs".encode(), 3) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_radius_and_preserve_connected_components(spark, radius):
    rng, fingerprints = random.Random(radius), {0}
    while len(fingerprints) < 150:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(44, 64), rng.randint(1, 6))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = values(find_near_duplicate_edges(fingerprints_df, radius))
    assert all(close_pairs(edge, radius) for edge in edges)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close_pairs(fingerprints, radius)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = edge_case_rows() + [(5, "A b c d"), (4, "a  B c d"), (None, "a b c d")]
    retained_ids = values(drop_near_duplicates(documents(spark, rows)), "doc_id")
    assert retained_ids == [
        (-9008,),
        (4,),
        (9001,),
        (9005,),
        (9006,),
        (9006,),
        (2**40,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
