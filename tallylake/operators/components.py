"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import Salts
from tallylake.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the minimum node of its component, given (`node`, `lower`) edges.

    `lower` must be less than `node`. A component's minimum node has no row in the result.
    """
    edges = scratch.store(edges.select("node", "lower").distinct())
    while True:
        # Large star: repoint each edge from its lower node to that node's minimum neighbour.
        min_neighbours = _min_neighbour_per_node(edges).withColumnRenamed(
            "node", "lower"
        )
        large_star = Salts.plan(edges, ["lower"]).join(edges, min_neighbours)
        large_star = large_star.select(
            "node",
            F.coalesce("lowest", "lower").alias("lower"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        # Small star: connect each node and its other lower neighbours to its minimum neighbour.
        is_reassigned = F.col("lower") != F.col("lowest")
        edges_with_min = Salts.plan(edges, ["node"]).join(
            large_star, _min_neighbour_per_node(large_star)
        )
        small_star = scratch.store(
            edges_with_min.groupBy(
                F.when(is_reassigned, F.col("lower"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.col("lowest").alias("lower"),
            ).agg(F.max(F.col("moved") | is_reassigned).alias("moved"))
        )
        edges = small_star.drop("moved")
        if small_star.filter("moved").isEmpty():
            return edges


def _min_neighbour_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))
