"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.llm.frames import with_group_totals
from quakesift.runtime import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, "node", F.min("other").alias("smallest"), salt=["other"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .where("other > node")
        .select("other", F.least("node", "smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "IF(other = smallest, node, other)", "smallest"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.where("smallest < node AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each non-root node, where ``component`` is the smallest reachable node id.

    ``pairs`` is an edge list with two id columns. Edge direction, duplicates, nulls and self-loops are ignored. The
    number of iterations grows logarithmically with the length of the longest path.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("other")
    )
    edges = materialize(oriented.where("node > other").distinct())
    steps = cycle([_small_star, _large_star])
    while not _has_converged(edges):
        edges = materialize(next(steps)(edges).toDF("node", "other").distinct())
    return edges.toDF("node", "component")
