import math

import numpy as np

from caskledger.llm import voronoi_search
from caskledger.llm.voronoi_search import (
    PartitioningConfig,
    quantise_embeddings,
    top_inner_products,
)
from tests.support import final_plan, values

SMALL_TASKS = PartitioningConfig(pivots=12, queries_per_task=9, vectors_per_task=70)


def make_vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(3)


def brute_force(queries, data, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        ]
        top_k = enumerate(sorted(candidates)[:k], 1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(result)


def clustered_vectors(count: int) -> list[tuple[int, list[int]]]:
    rng = np.random.default_rng(count)
    points = 1000 * np.eye(6)[rng.integers(6, size=count)] + rng.normal(
        0, 15, (count, 6)
    )
    return list(enumerate(points.astype(int).tolist()))


def assert_matches_brute_force(spark, queries, data, k: int) -> None:
    result_df = top_inner_products(
        make_vectors(spark, queries), make_vectors(spark, data), k, SMALL_TASKS
    )
    assert values(result_df) == brute_force(queries, data, k)


def test_clustered_data_is_routed_only_to_nearby_groups(spark, monkeypatch):
    routing_results = []
    original_routing = voronoi_search._routing

    def routing_spy(*args):
        routing_results.append(original_routing(*args))
        return routing_results[-1]

    monkeypatch.setattr(voronoi_search, "_routing", routing_spy)
    data = clustered_vectors(600)
    assert_matches_brute_force(spark, data[::7], data, 5)
    routes = values(routing_results[0][1], "cell", "group")
    cells, groups = map(set, zip(*routes))
    assert len(routes) < len(cells) * len(groups) / 2


def test_pivot_sample_is_filtered_before_take_ordered(spark):
    vectors_df = spark.range(50_000, numPartitions=20).selectExpr(
        "id AS vec_id", "array(id) AS vector"
    )
    sample_df = voronoi_search._sample_rows(vectors_df, 50_000, 100)
    plan = final_plan(sample_df)
    assert plan.index("Filter") > plan.index("TakeOrdered")
    assert sample_df.count() == 100


def test_handles_ties_duplicates_and_unequal_vector_lengths(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (200, 4)) * rng.integers(1, 30, (200, 1))
    data = list(enumerate(points.tolist()))
    data += [(1000 - i, [50, 50, 50, 50]) for i in range(150)]
    data += [
        (300, [0, 0, 0, 0]),
        (301, []),
        (302, [9]),
        (303, [1, 2, 3, 4, 500]),
        data[5],
    ]
    assert_matches_brute_force(spark, data[:-5:9] + data[-5:-1], data, 10)


def test_scores_beyond_float_precision_are_exact(spark):
    data = [(i, [2**30 + i, 2**30 - i, 1]) for i in range(8)]
    assert_matches_brute_force(spark, data, data, 10)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row = [(1, [1, 2])]
    for queries, data in ((single_row, []), ([], single_row), (single_row, single_row)):
        assert_matches_brute_force(spark, queries, data, 3)


def test_ignores_rows_with_nulls_and_deduplicates_query_ids(spark):
    data = [(1, [1]), (2, None), (3, [None]), (None, [9]), (4, [4])]
    result_df = top_inner_products(
        make_vectors(spark, [*data, (1, [2])]), make_vectors(spark, data), 5
    )
    assert values(result_df) == [(1, 1, 4, 4), (4, 1, 1, 4)]


def test_quantisation_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    rows = [[0.5, -0.0001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = spark.createDataFrame(
        enumerate(rows), "vec_id long, embedding array<float>"
    )
    assert values(quantise_embeddings(embeddings_df)) == [(0, [512, -1]), (5, [])]
