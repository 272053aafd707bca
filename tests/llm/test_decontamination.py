import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caskledger.llm import decontamination
from caskledger.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from caskledger.storage.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows, plan_nodes_above_scan, values

TEMPLATE = "Answer the following question with one of the four letters given below."
# Synthetic benchmark items; six of them start with the same prompt template.
ITEMS = [(item_id, prose(500 + item_id, 14 + 17 * item_id)) for item_id in range(8)]
ITEMS += [
    (item_id, f"{TEMPLATE} {prose(500 + item_id, 25)}") for item_id in range(8, 14)
]


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def shingles_of(text: str | None) -> list[int]:
    def combine_hashes(seed: int, word_hash: int) -> int:
        return xxh64_intdigest(word_hash.to_bytes(8, "little"), seed)

    word_hashes = [
        xxh64_intdigest(w.encode(), 42)
        for w in re.findall(r"[^\W_]+", (text or "").lower())
    ]
    return [
        reduce(combine_hashes, word_hashes[i : i + 5], 42)
        for i in range(len(word_hashes) - 4)
    ]


def brute_force(text: str, config: MatchConfig) -> list[tuple]:
    """Find leaks by comparing each item to every same-size window, or the whole text if shorter."""
    shingles_by_item = {item_id: shingles_of(item) for item_id, item in ITEMS}
    item_frequency = Counter(
        shingle for item in shingles_by_item.values() for shingle in set(item)
    )

    def weights(counts: Counter) -> np.ndarray:
        return np.array(
            [
                n * max(1, 5 - max(1, item_frequency[s]).bit_length())
                for s, n in counts.items()
            ]
        )

    def simhash(counts: Counter) -> np.ndarray:
        bits = np.array(
            [[shingle >> bit & 1 for bit in range(64)] for shingle in counts]
        )
        return 2 * weights(counts) @ bits > weights(counts).sum()

    shingles, leaks = shingles_of(text), []
    for item_id, item_shingles in shingles_by_item.items():
        matches, item_counts, window_size = (
            [],
            Counter(item_shingles),
            min(len(item_shingles), len(shingles)),
        )
        for start in range(len(shingles) - window_size + 1):
            window_counts = Counter(shingles[start : start + window_size])
            similarity = (
                weights(window_counts & item_counts).sum()
                / weights(window_counts | item_counts).sum()
            )
            if similarity >= config.min_similarity:
                if (
                    simhash(window_counts) != simhash(item_counts)
                ).sum() <= config.radius:
                    matches.append((-similarity, start))
        leaks += [
            (-neg_similarity, item_id, start, window_size + 4)
            for neg_similarity, start in sorted(matches)[:1]
        ]
    return sorted(leaks, reverse=True)


def contaminated_documents() -> list[tuple[int, str]]:
    passages = [
        f"{TEMPLATE} {prose(1, 25)}",
        f"{ITEMS[0][1]} {ITEMS[3][1]} {ITEMS[0][1]}",
    ]
    for _, item in ITEMS:
        words = item.split()
        passages += [
            item,
            item.upper().replace(" ", ",\n"),
            " ".join(words[2:]),
            " ".join([*words[:20], "changed", *words[21:]]),
            " ".join(words[: len(words) // 2]),
        ]
    return [
        (
            doc_id,
            f"{prose(doc_id, doc_id * 7 % 150)} {passage} {prose(-doc_id, doc_id % 3 * 9)}",
        )
        for doc_id, passage in enumerate(passages)
    ]


@pytest.mark.parametrize(
    ("rule", "broadcast_rows"),
    [(MatchConfig(), 10**6), (MatchConfig(min_similarity=0.6, radius=6), 0)],
)
def test_find_leaks_matches_brute_force(
    spark, configure, as_if_large, rule, broadcast_rows
):
    configure({"spark.caskledger.broadcastRows": broadcast_rows})
    rows = contaminated_documents()
    truncations = (slice(-1), slice(2, None), slice(8, None), slice(20))
    rows += enumerate(
        (" ".join(item.split()[span]) for _, item in ITEMS for span in truncations),
        1000,
    )
    expected = [
        (doc_id, *leak) for doc_id, text in rows for leak in brute_force(text, rule)
    ]
    leaks_df = find_leaks(documents(spark, rows), make_benchmark(spark, ITEMS), rule)
    assert_same_rows(leaks_df.selectExpr("doc_id", "inline(leaks)").collect(), expected)
    assert (
        sum(leak[1] < 1 for leak in expected)
        > 5
        < sum(leak[1] == 1 for leak in expected)
    )


def test_detects_edited_items_at_similarity_threshold(spark):
    # Replacing one word changes 5 of 45 shingles, giving a Jaccard similarity of 40 / 50.
    items = [(item_id, prose(2000 + item_id, 49)) for item_id in range(300)]
    edited = [
        (i, " ".join([*text.split()[:24], "other", *text.split()[25:]]))
        for i, text in items
    ]
    leaks_df = find_leaks(documents(spark, edited), make_benchmark(spark, items))
    leaks = values(
        leaks_df.selectExpr("doc_id", "inline(leaks)"),
        "doc_id",
        "item_id",
        "similarity",
    )
    assert leaks == [(item_id, item_id, 0.8) for item_id, _ in items]


def test_compares_whole_document_when_shorter_than_item(spark):
    words = prose(6, 38).split()
    docs = documents(
        spark, [(length, " ".join(words[:length])) for length in (37, 32, 31, 5, 4)]
    )
    leaks_df = find_leaks(docs, make_benchmark(spark, [(7, " ".join(words))]))
    expected = [(32, 28 / 34, 7, 0, 32), (37, 33 / 34, 7, 0, 37)]
    assert_same_rows(leaks_df.selectExpr("doc_id", "inline(leaks)").collect(), expected)


def test_detects_question_without_downweighted_template(spark):
    # The document has only 22 of 33 shingles, but the 8 shared by all items have weight 1, not 4.
    items = [(i, f"{TEMPLATE} q{i} {prose(i, 24)}") for i in range(8)]
    docs = documents(spark, [(1, " ".join(items[0][1].split()[11:]))])
    leaks_df = find_leaks(docs, make_benchmark(spark, items)).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert_same_rows(leaks_df.collect(), [(1, 88 / 108, 0, 0, 26)])


def test_drop_leaks_preserves_edge_case_rows_and_avoids_python_udfs(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    item = ITEMS[2][1]
    items = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, ITEMS[0][1]),
        (4, ITEMS[0][1]),
    ]
    contaminated_rows = [(None, item), (9006, item), (1, ITEMS[0][1]), (1, ITEMS[0][1])]
    contaminated_rows.append((2, f"{prose(2, 30_000)} {item}"))
    clean_df = drop_leaks(
        documents(spark, edge_case_rows() + contaminated_rows),
        make_benchmark(spark, items),
    )
    assert_same_rows(clean_df.collect(), edge_case_rows())
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_prefilters_shingles_before_shuffle_for_large_benchmark(spark, configure):
    configure({"spark.caskledger.broadcastRows": 0})
    index = decontamination._Index.build(make_benchmark(spark, ITEMS), 5)
    shingles_df = materialize(spark.range(100).withColumn("shingle", F.xxhash64("id")))
    node_names = [
        node.split()[0]
        for node in plan_nodes_above_scan(index.known(shingles_df), "id:bigint,shingle")
    ]
    assert node_names.index("BroadcastHashJoin") > node_names.index("Exchange")


def test_long_item_does_not_overflow_counters(spark):
    item = prose(3, 4200)
    docs = documents(spark, [(1, f"{prose(4, 10)} {item}"), (2, prose(5, 4200))])
    leaks_df = find_leaks(docs, make_benchmark(spark, [(7, item)])).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert values(leaks_df) == [(1, 1.0, 7, 10, 4200)]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, ITEMS[0][1])])
    assert values(find_leaks(docs, make_benchmark(spark, [])), "leaks") == [([],)]
    assert find_leaks(documents(spark, []), make_benchmark(spark, ITEMS)).isEmpty()
