"""Exact top-k maximum inner product search, implemented as a Voronoi-partitioned kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An
extra dimension maps all vectors onto the unit sphere, where a larger inner product means a smaller
distance (Bachrach et al., 2014). Queries and data are then assigned to their nearest pivot's cell.
Per-cell statistics bound the k-th neighbour distance of every query in a cell, which is used to
prune candidates. Only the remaining data is shuffled to the cell's group for exact scoring.

Groups are hash-partitioned by id into query blocks and data slices, so task size stays bounded
even for a skewed cell full of identical vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.rows import deterministic_uniform
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize

# Well above the floating-point error of a distance, so pruning never drops a tie.
_DISTANCE_TOLERANCE = 1e-5
_SAMPLE_PER_PIVOT = 16
_SCORES_PER_BATCH = 1 << 21
_MATCH_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings. These affect performance only, never the result."""

    pivots: int = 256
    queries_per_task: int = 4096
    vectors_per_task: int = 16_384


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component as ``floor(scale * x)``.

    Embeddings with any non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    layout: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` by inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Rows with the query's own id are excluded, and ties go to the smaller id. Shorter vectors are
    zero-padded, and rows containing a null are dropped. Duplicate data rows are separate
    candidates; queries are deduplicated by id, keeping the smallest vector. Scores are clamped to
    the int64 range.
    """
    data = _drop_incomplete_vectors(data)
    queries = (
        _drop_incomplete_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = data.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm)))
    row_count, width, max_norm = stats.first()
    sphere = _UnitSphereTransform(width or 0, max_norm or 1.0)
    pivots = _fit_pivots(
        _sample_rows(data, row_count, layout.pivots * _SAMPLE_PER_PIVOT), sphere
    )
    data = materialize(_assign_cells(data, sphere.lift_data, pivots))
    queries = materialize(_assign_cells(queries, sphere.lift_queries, pivots))

    # Safe to broadcast: both routing tables have at most one row per pair of pivots.
    query_routes, data_routes = map(
        F.broadcast, _routing(queries, data, pivots, k, layout)
    )
    id_hash = F.xxhash64("vec_id")
    routed_queries = queries.join(query_routes, "cell").withColumns(
        {
            "block": F.pmod(id_hash, "blocks"),
            "slice": F.explode(F.expr("sequence(0L, slices - 1)")),
        }
    )
    pruned_data = data.join(data_routes, "cell").filter("distance >= least_distance")
    routed_data = pruned_data.withColumns(
        {
            "slice": F.pmod(id_hash, "slices"),
            "block": F.explode(F.expr("sequence(0L, blocks - 1)")),
        }
    )
    keys = ["group", "block", "slice"]
    num_partitions = get_shuffle_partitions(data)
    routed_queries, routed_data = (
        df.select(*keys, "vec_id", "vector")
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        for df in (routed_queries, routed_data)
    )

    def search_block(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _top_k_matches(block, candidates, sphere.width, k), _MATCH_SCHEMA
        )

    matches = routed_queries.cogroup(routed_data).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors to unit length so that ranking by distance matches ranking by inner product."""

    width: int
    longest: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width).astype(float)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        return np.column_stack([points, np.zeros(len(points))])


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _sample_rows(data: DataFrame, row_count: int, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` of the ``row_count`` rows.

    Rows are pre-filtered during the scan. Otherwise every task would send ``size`` rows to the
    single task that applies the final limit.
    """
    sample_key = deterministic_uniform("vec_id")
    return (
        data.filter(sample_key * row_count < 2 * size).orderBy(sample_key).limit(size)
    )


def _fit_pivots(sample: DataFrame, sphere: _UnitSphereTransform) -> np.ndarray:
    """Run a few k-means iterations on a sample and return the centroids."""
    points = sphere.lift_data(sample.toArrow()["vector"])
    if not len(points):
        return np.zeros((1, sphere.width + 1))
    pivots = points[::_SAMPLE_PER_PIVOT]
    for _ in range(5):
        cells = _distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(
    rows: DataFrame, transform: Callable, pivots: np.ndarray
) -> DataFrame:
    """Add the ``cell`` of each vector's nearest pivot, and the ``distance`` to it."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(transform(batch["vector"]), pivots)
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    return rows.mapInArrow(
        assign_batches, "vec_id long, vector array<long>, cell long, distance double"
    )


def _routing(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    layout: PartitioningConfig,
) -> tuple[DataFrame, DataFrame]:
    """Build the query and data routing tables.

    The first maps each query cell to its group. The second maps each data cell to the groups that
    need it, with the minimum distance from the pivot at which a vector is a candidate.
    """
    pivot_distances = _distances(pivots, pivots)
    query_counts, query_radius = _cell_sizes_and_radii(queries, len(pivots))
    data_counts, data_radius = _cell_sizes_and_radii(data, len(pivots))
    # Bound a query's k-th neighbour distance by the triangle inequality through both pivots. Use
    # the (k + 1)-th closest summary vector, because one of them may have the query's own id.
    cells, distances = _nearest_to_pivots(data, k + 1)
    upper_bounds = np.sort(pivot_distances[:, cells] + distances, axis=1)
    search_radius = query_radius + (upper_bounds[:, k] if len(cells) > k else np.inf)
    lower_bounds = (
        pivot_distances - (query_radius + search_radius + _DISTANCE_TOLERANCE)[:, None]
    )

    query_routes, data_routes = [], []
    for group, query_cells in enumerate(
        _group_nearby_cells(pivot_distances, query_counts, layout.queries_per_task)
    ):
        min_distance = lower_bounds[query_cells].min(axis=0)
        data_cells = np.flatnonzero(
            (data_counts > 0) & (data_radius >= min_distance)
        ).tolist()
        num_blocks = math.ceil(
            query_counts[query_cells].sum() / layout.queries_per_task
        )
        num_slices = max(
            1, math.ceil(data_counts[data_cells].sum() / layout.vectors_per_task)
        )
        query_routes += [(cell, group, num_blocks, num_slices) for cell in query_cells]
        data_routes += [
            (cell, group, num_blocks, num_slices, float(min_distance[cell]))
            for cell in data_cells
        ]
    create_df = data.sparkSession.createDataFrame
    schema = "cell long, group long, blocks long, slices long"
    return create_df(query_routes, schema), create_df(
        data_routes, f"{schema}, least_distance double"
    )


def _cell_sizes_and_radii(
    rows: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's vector count and maximum distance from its pivot."""
    sizes = np.zeros(num_cells, int)
    radii = np.zeros(num_cells)
    for cell, size, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return sizes, radii


def _nearest_to_pivots(data: DataFrame, per_cell: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and distance of the vectors nearest to each pivot, deduplicated by id."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    ranked = data.select("vec_id", "cell", "distance", rank.alias("rank"))
    nearest = ranked.filter(F.col("rank") <= per_cell).toArrow()
    _, unique_idx = np.unique(nearest["vec_id"].to_numpy(), return_index=True)
    return (
        nearest["cell"].to_numpy()[unique_idx],
        nearest["distance"].to_numpy()[unique_idx],
    )


def _group_nearby_cells(
    pivot_distances: np.ndarray, sizes: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Greedily group nearby cells, since they share most of their candidate data."""
    remaining = np.flatnonzero(sizes)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        num_cells = max(
            1, np.searchsorted(np.cumsum(sizes[remaining]), capacity, "right")
        )
        yield remaining[:num_cells].tolist()
        remaining = remaining[num_cells:]


def _top_k_matches(
    queries: pa.Table, data: pa.Table, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of a data slice for each query in a block, skipping self-matches."""
    if not data.num_rows:
        return
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    vectors = _to_padded_matrix(data["vector"], width)
    for batch in queries.combine_chunks().to_batches(
        max(1, _SCORES_PER_BATCH // len(ids))
    ):
        query_ids = batch["vec_id"].to_numpy()
        not_self = query_ids[:, None] != ids
        products = _inner_products(_to_padded_matrix(batch["vector"], width), vectors)
        scores = np.where(not_self, products, np.iinfo(np.int64).min)
        kth = max(0, len(ids) - k)
        threshold = np.partition(scores, kth, axis=1)[:, kth, None]
        is_above = scores > threshold
        is_tied = (scores == threshold) & not_self
        is_tied &= is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
        row, column = np.nonzero(is_above | is_tied)
        yield pa.record_batch(
            [query_ids[row], ids[column], scores[row, column]], schema=_MATCH_SCHEMA
        )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, with a float64 fast path when every sum fits in 53 bits."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(-(2**63), 2**63 - 1).astype(np.int64)
