"""Connected components using only DataFrame operations.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Edges are directed from ``high`` to ``low``. The edge count never grows, a chain of n nodes converges in about log n
iterations, and the edges of high-degree nodes are salted in both steps to handle skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftmill.llm.joins import salted_join, compute_salt_counts
from siftmill.runtime import materialize


def _compute_neighbour_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s neighbourhood minimum (``least``, itself included) and ``below``/``above`` neighbour counts."""
    node = F.col("node")
    is_high = F.col("node") == F.col("high")
    endpoints = edges.withColumn("node", F.explode(F.array("high", "low")))
    degree_aggs = (
        F.count_if(is_high).alias("below"),
        F.count_if(~is_high).alias("above"),
    )
    return endpoints.groupBy(node).agg(F.min("low").alias("least"), *degree_aggs)


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    low_nodes = (
        neighbour_stats.where(F.col("above") > 0)
        .select("node", "above", "least")
        .toDF("low", "size", "least")
    )
    return salted_join(edges, low_nodes, "low", "high").select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them, per salt bucket for high-degree nodes."""
    salt_counts = compute_salt_counts(
        neighbour_stats.select("node", "below").toDF("high", "size"), "high"
    )
    salted_window = Window.partitionBy("high", F.pmod(F.xxhash64("low"), "_salts"))
    edges_with_min = edges.join(salt_counts, "high", "left").withColumn(
        "least", F.min("low").over(salted_window)
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(new_high.alias("high"), F.col("least").alias("low"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in ``input_edges`` (a, b), where root is the smallest node in its component.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored; edges are deduplicated.
    """
    edges = (
        input_edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("high", "low")
    )
    is_unconverged = (F.col("below") > 0) & (F.col("below") + F.col("above") > 1)
    while True:
        edges = materialize(edges.distinct())
        neighbour_stats = materialize(_compute_neighbour_stats(edges))
        if neighbour_stats.where(is_unconverged).count() == 0:
            return neighbour_stats.select("node", F.col("least").alias("root"))
        edges = _small_star(_large_star(edges, neighbour_stats), neighbour_stats)
