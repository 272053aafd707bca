"""Tests for generic operators: results against brute force, and query plans under skew."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caskledger.operators import sampling
from caskledger.operators.as_of import as_of_join
from caskledger.operators.components import find_connected_components
from caskledger.operators.counting import count_distinct_by_block
from caskledger.operators.joins import join_many_to_many, lookup_join
from caskledger.operators.keys import add_sorted_surrogate_key, add_surrogate_key
from caskledger.operators.running import (
    add_group_sums,
    top_n_per_group,
    add_running_sums,
)
from caskledger.operators.sampling import sample_per_group
from caskledger.operators.similarity import fuzzy_match_labels
from caskledger.operators.skew import has_hot_group
from caskledger.storage.scratch import materialize
from tests.support import edit_distance, final_plan, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 400 END AS key"
    return spark.range(12_000, numPartitions=6).selectExpr(
        "id", key_expr, "hash(id) % 9 AS amount"
    )


def test_has_hot_group_detects_only_skew_above_threshold(skewed, configure):
    assert not has_hot_group(skewed, ["key"])
    configure({"spark.caskledger.hotGroupRows": "1000"})
    assert has_hot_group(skewed, ["key"])
    assert not has_hot_group(skewed, ["id"])
    assert not has_hot_group(skewed.limit(0), ["key"])


def test_lookup_join_splits_hot_key_when_lookup_is_aggregated_on_join_key(
    skewed, as_if_large
):
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, counts_df, ["key"])
    assert "skew=true" in final_plan(joined_df)
    assert values(joined_df) == values(
        skewed.join(counts_df, "key", "left"), *joined_df.columns
    )


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_left_join_splits_hot_key_on_right_side(
    spark, skewed, as_if_large, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    key_expr = "CASE WHEN id < -5 THEN 0 ELSE nullif(id, 9) END AS key"
    left_df = spark.range(-8, 400, numPartitions=1).selectExpr(
        key_expr, "id AS left_id"
    )
    rows = values(
        join_many_to_many(left_df, skewed, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:-1] for row in rows] == values(left_df.join(skewed, "key", "left"))
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 3


def test_split_sums_match_plain_window_sums(skewed, as_if_large):
    amounts = {"so_far": F.col("amount"), "place": F.lit(1)}

    def compute_sums(split: bool) -> list[tuple]:
        running_df = add_running_sums(
            skewed, ["key"], [F.desc("amount"), "id"], amounts, split
        )
        return values(
            add_group_sums(running_df, ["key"], {"overall": F.col("amount")}, split)
        )

    assert compute_sums(split=True) == compute_sums(split=False)


def test_as_of_join_distributes_hot_key_and_matches_latest_record(
    spark, skewed, as_if_large
):
    day = "date_from_unix_date(nullif(pmod(hash(id), 200), 7))"
    df = skewed.selectExpr("id", "key", f"{day} AS day")
    history_df = (
        df.filter("id % 7 = 0").groupBy("key", F.col("day").alias("since")).count()
    )
    history = [entry for entry in values(history_df) if None not in entry]

    joined_df = as_of_join(df, history_df, ["key"], "day", "since")
    rows = values(joined_df.withColumn("task", F.spark_partition_id()))

    assert [row[0] for row in rows] == list(range(12_000))
    assert max(Counter(row[-1] for row in rows).values()) < 4000
    for _, key, day, since, count, _ in rows:
        candidates = [
            entry[1:]
            for entry in history
            if entry[0] == key and day and entry[1] <= day
        ]
        assert (since, count) == max(candidates, default=(None, None))


def test_count_distinct_by_block_is_exact(spark):
    numbers = [*range(-130, 130, 3), 63, 63, 64, -1, -64, 2**63 - 1, -(2**63), None]
    df = spark.createDataFrame([(number,) for number in numbers], "n long")
    totals_df = count_distinct_by_block(df, [], "n").agg(
        F.sum("rows"), F.sum("numbers")
    )
    assert values(totals_df) == [(len(numbers), len(set(numbers) - {None}))]


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert values(top_df.filter("key = 0"), "position", "id") == [
        (1, 11_997),
        (2, 11_994),
    ]
    assert ", 2, Partial" in final_plan(top_df)


def test_surrogate_key_on_materialized_input_avoids_shuffle(skewed):
    materialized_df = materialize(skewed).filter("id < 3000 OR id > 9000")
    keyed_df = add_surrogate_key(materialized_df, "n", first=100)
    assert "ShuffleQueryStage" not in final_plan(keyed_df)
    assert values(keyed_df, "n") == [(n,) for n in range(100, 100 + 5999)]
    assert values(keyed_df.drop("n")) == values(materialized_df)


def test_surrogate_key_is_stable_across_task_retries(skewed):
    def fail_midway_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    keyed_df = add_surrogate_key(materialize(skewed), "n")
    retried_df = materialize(keyed_df.mapInArrow(fail_midway_once, keyed_df.schema))
    assert values(retried_df) == values(keyed_df)


def test_surrogate_key_raises_if_partitioning_changes(skewed, configure):
    keyed_df = add_surrogate_key(materialize(skewed), "n")
    configure({"spark.sql.files.maxPartitionNum": "1"})
    with pytest.raises(PySparkException, match="changed partitions"):
        keyed_df.collect()


def test_sorted_surrogate_key_is_independent_of_input_order(skewed, as_if_large):
    keyed_df = add_sorted_surrogate_key(skewed.repartition(5), "n")
    assert values(keyed_df, "n", "id") == [(n + 1, n) for n in range(12_000)]


def test_sorted_surrogate_key_does_not_rescan_to_count_rows(
    skewed, as_if_large, probes
):
    add_sorted_surrogate_key(skewed, "n")
    assert probes == []


@pytest.mark.parametrize("chosen", ["true", "key IS NULL", "hash(id) = 0", "false"])
def test_sorted_surrogate_key_handles_nulls_duplicates_and_empty_input(
    skewed, as_if_large, configure, chosen
):
    configure({"spark.sql.shuffle.partitions": "50"})
    keys_df = skewed.filter(chosen).select("key")
    sorted_keys = [key for (key,) in keys_df.orderBy("key").collect()]
    assert values(add_sorted_surrogate_key(keys_df, "n", first=5)) == list(
        enumerate(sorted_keys, 5)
    )


def test_sorted_surrogate_key_does_not_double_count_retried_write(
    skewed, as_if_large, monkeypatch
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_materialize(df):
        return materialize(df.mapInArrow(fail_once, df.schema))

    monkeypatch.setattr("caskledger.storage.scratch.materialize", flaky_materialize)
    assert values(add_sorted_surrogate_key(skewed, "n"), "n", "id") == [
        (n + 1, n) for n in range(12_000)
    ]


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(-100, 200), 300)))
    edges += [(999, leaf) for leaf in range(500, 900)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    edges += [(5000, 5000), edges[0]]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    roots = find_connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert values(roots) == sorted(
        (n, min(nodes)) for n, nodes in components.items() if n > min(nodes)
    )


@pytest.mark.parametrize("max_edits", [1, 3])
def test_fuzzy_match_labels_agrees_with_brute_force(spark, max_edits, monkeypatch):
    monkeypatch.setattr("caskledger.operators.similarity._SLICE", 7)
    rng = random.Random(max_edits)
    alphabet = "ab \né😀"

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = ["".join(rng.choices(alphabet, k=length)) for length in [*range(30)] * 3]
    sources = {(rng.randint(1, 2), add_typos(word)) for word in words * 2}
    targets = {(rng.randint(1, 2), add_typos(word)) for word in words * 2}
    expected = [
        (block, label, match, distance)
        for block, label in sources
        for target_block, match in targets
        if block == target_block
        and (distance := edit_distance(label, match)) <= max_edits
    ]
    schema = "block int, label string"
    dfs = [spark.createDataFrame(list(rows), schema) for rows in (sources, targets)]
    assert values(fuzzy_match_labels(*dfs, "block", max_edits)) == sorted(expected)


def test_stratified_sample_is_uniform_over_rows_including_duplicates(spark):
    value_expr = "explode(array(1, 1, 1, 1, 1, 1, 2, 2, 3, NULL)) AS v"
    df = spark.range(3000).selectExpr("id AS stratum", value_expr)
    sample = values(sample_per_group(df, ["stratum"], 3, seed=1))

    assert set(Counter(stratum for stratum, _ in sample).values()) == {3}
    shares = {
        value: count / len(sample)
        for value, count in Counter(v for _, v in sample).items()
    }
    assert shares == pytest.approx({1: 0.6, 2: 0.2, 3: 0.1, None: 0.1}, abs=0.015)
    all_ones_count = sum(
        count == 3 for (_, value), count in Counter(sample).items() if value == 1
    )
    assert all_ones_count / 3000 == pytest.approx(6 / 10 * 5 / 9 * 4 / 8, abs=0.025)
    assert (
        values(sample_per_group(df.orderBy(F.rand(4)), ["stratum"], 3, seed=1))
        == sample
    )
    assert values(sample_per_group(df, ["stratum"], 3, seed=2)) != sample
    assert values(sample_per_group(df, ["stratum"], 25, seed=1)) == values(df)


def test_stratified_sample_shuffles_small_fraction_of_rows(spark, monkeypatch):
    shuffled_counts = []
    original_holding_ranks = sampling._holding_ranks

    def spy_holding_ranks(df, order):
        shuffled_counts.append(df.count())
        return original_holding_ranks(df, order)

    monkeypatch.setattr(sampling, "_holding_ranks", spy_holding_ranks)
    df = spark.range(200_000).selectExpr("id % 4 AS stratum", "id")
    assert sample_per_group(df, ["stratum"], 25, seed=1).distinct().count() == 100
    assert sum(shuffled_counts) < 10_000
