"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of steps
grows with the logarithm of a component's size rather than with its diameter, and no step adds
edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.session import materialize, get_shuffle_partitions
from botsieve.sources.folders import ScratchSpace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in the two-column ``edges``, ignoring self-loops.

    The root is the component's minimum node. Neighbours of high-degree nodes are distributed across
    all tasks, so a single component can safely contain most of the nodes.
    """
    pairs = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    # Use tables, not checkpoints: the joins would square a checkpoint's size estimate every step.
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.keep(pairs.filter("node != root").distinct())
        while not _all_stars(links):
            links = scratch.keep(_small_star(scratch.keep(_large_star(links))))
        links = materialize(links)
    return links.unionByName(
        links.select(F.col("root").alias("node"), "root").distinct()
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = _neighbours(edges).groupBy("centre")
    degrees = nodes.agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    return degrees.filter("degree > 1 AND least < centre").isEmpty()


def _with_min_neighbour(edges: DataFrame, centre: str, neighbour: str) -> DataFrame:
    """Add each centre's minimum neighbour as ``least``, using salted aggregation to avoid skew."""
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64(neighbour), get_shuffle_partitions(edges))
    )
    minima = salted.groupBy(centre, "salt").agg(F.min(neighbour).alias("least"))
    minima = minima.withColumn("least", F.min("least").over(Window.partitionBy(centre)))
    return salted.join(minima, [centre, "salt"]).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        _neighbours(edges), "centre", "neighbour"
    ).filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, least) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node_expr = "CASE WHEN root = least THEN node ELSE root END AS node"
    return (
        _with_min_neighbour(edges, "node", "root")
        .selectExpr(node_expr, "least AS root")
        .distinct()
    )
