"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the edge count never grows, and a node's neighbours
are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.storage.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node IDs. Roots do not get a row of their own.
    """
    node_cols = input_edges.columns
    directed_edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges = materialize(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(_compress_paths(edges)))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _get_min_parents(edges), ["node"], nulls_match=True)
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = union_by_name(edges, edges.select(F.col("parent").alias("node")))
    degrees = endpoints.groupBy("node").agg(
        F.count("parent").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()
