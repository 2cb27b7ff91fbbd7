"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a minimum per node, with partial aggregation before the shuffle, and then a join
whose skewed keys are split by adaptive query execution. No task has to hold a whole component. The
number of iterations is logarithmic in the length of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.frames import prepare_for_skew_join
from kerbflow.session import settled


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``raw_edges`` has two node columns. Edge direction, duplicates and self-loops are ignored.
    """
    node_columns = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("root")
    )
    edges = settled(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(prepare_for_skew_join(min_neighbours), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = edges.join(prepare_for_skew_join(min_neighbours), "node").select(
        child_node, "least"
    )
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.filter("hangs = 1 AND edges > 1").count() == 0
