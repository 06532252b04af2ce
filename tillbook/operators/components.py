"""Scalable connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
minimum and a join whose skewed partitions Spark can split, so no single task has to process all of
a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where `root` is its component's smallest node.

    `edges` has two columns holding each edge's endpoints in either order. Self-loops, duplicates
    and edges with a null endpoint are ignored. A path of n nodes takes about log2(n) iterations,
    each materialized to scratch storage.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return valid_edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_per_key(
        edges, _find_min_neighbours(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _canonicalize_edges(
        join_per_key(edges, _find_min_neighbours(edges), "node").select(
            source_node, "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("is_upper").alias("upper")
    )
    return nodes.filter((F.col("degree") > 1) & (F.col("upper") == 1)).isEmpty()
