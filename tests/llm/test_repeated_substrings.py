import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caskledger.llm.repeated_substrings import remove_repeats
from caskledger.llm.suffix_bucket import multikey_quicksort
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if substring_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                retained_bytes,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **kwargs: int
) -> None:
    result_rows = remove_repeats(documents(spark, rows), window, **kwargs).collect()
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force(rows, window))


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4)))
def test_multikey_quicksort_sorts_lexicographically(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    assert [rows[i] for i in multikey_quicksort(keys)] == sorted(rows)


def test_removes_repeats_of_at_least_window_length(spark):
    rows = []
    for length in (399, 400, 401, 1500):
        passage = prose(length, 400)[:length]
        rows.append(
            (length, f"{prose(length + 1, 70)}<{passage}>{prose(length + 2, 3)}")
        )
        rows.append((-length, f"[{passage}]"))
    repeated = prose(1, 100)
    rows.append((1, f"{repeated} and again: {repeated}"))
    assert_matches_brute_force(spark, rows + edge_case_rows(), 400)


def test_handles_shared_passages_and_duplicates_spanning_many_buckets(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "24"})
    rng, passage = random.Random(1), prose(1, 90)
    padding_texts = [prose(seed, 25) for seed in range(10, 70)]
    rows = [(doc_id, prose(2, 120)) for doc_id in range(150)]
    for doc_id in range(150, 400):
        shared = passage[: rng.choice([150, 300, 390, len(passage)])]
        rows.append(
            (doc_id, rng.choice(padding_texts) + shared + rng.choice(padding_texts))
        )
    assert_matches_brute_force(spark, rows, 400)


def test_handles_overlapping_repeats_in_periodic_text(spark):
    rows = [
        (1, "a" * 400),
        (2, "b" * 401),
        (3, "x" + "né " * 70_000 + "y"),
        (4, "\0" * 450),
    ]
    assert_matches_brute_force(
        spark, rows + [(5, "ab" * 200 + "a"), (6, "cd" * 201)], 400
    )


@pytest.mark.parametrize("window", [8, 15, 22])
def test_handles_random_binary_texts_across_partition_boundaries(
    spark, configure, window
):
    configure({"spark.sql.shuffle.partitions": "24"})
    rng = random.Random(window)
    texts = (
        "".join(rng.choices("\0a", (4, 1), k=rng.randrange(60))) for _ in range(200)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_handles_ranges_split_into_multiple_buckets(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(batch_rows)
    texts = [
        "".join(rng.choices("\0aé", (6, 1, 1), k=rng.randrange(60))) for _ in range(200)
    ]
    rows = list(enumerate(texts + [prose(1, 12)] * 100))
    assert_matches_brute_force(spark, rows, 18, bucket_suffixes=20, most_ranges=8)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
