"""Connected components of a graph held as an edge table.

Alternating star contraction: every round links each node's larger neighbours
to its smallest one, then does the same among the smaller neighbours. Edges
never outgrow the input, the graph stays distributed, and components of any
diameter collapse to stars in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.llm.storage import stored


def _with_least(neighbours: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour (``least``) to its neighbour rows.

    The minimum is combined before the shuffle and joined back, so the rows of
    a node with very many neighbours can be split over several tasks.
    """
    least = neighbours.groupBy("node").agg(F.min("neighbour").alias("least"))
    return neighbours.join(least, "node")


def _contract(edges: DataFrame) -> DataFrame:
    """One round of contraction; edges run from ``node`` to a smaller ``neighbour``."""
    both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    large = (
        _with_least(both)
        .where("neighbour > node")
        .select(F.col("neighbour").alias("node"), F.least("node", "least").alias("neighbour"))
        .distinct()
    )
    small = _with_least(large)
    return (
        small.select("node", F.col("least").alias("neighbour"))
        .unionByName(small.where("neighbour > least").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge set; equal for equal sets."""
    key = F.xxhash64("node", "neighbour").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(key)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that is not the smallest of its component.

    ``edges`` has two columns of node ids (BIGINT); direction, repeats and
    self-loops do not matter, edges with a NULL end are ignored. Returns
    ``node`` and ``component``, the smallest id reachable from it. Nodes that
    are missing from the result are their own component.
    """
    a, b = edges.columns
    edges = stored(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "edges",
    )
    before = _signature(edges)
    while before[0]:
        edges = stored(_contract(edges), "edges")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("neighbour").alias("component"))
