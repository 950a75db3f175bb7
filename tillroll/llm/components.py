"""Connected components of a graph given as an edge table.

Every round each vertex joins its neighbour of lowest random priority and the
graph is redrawn between the joined vertices, so the number of vertices falls
by a constant factor in expectation, also on long chains. A vertex with very
many neighbours costs one partially aggregated minimum; neighbour lists are
never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import write_intermediate


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex that has an edge, named by its smallest vertex.

    ``edges`` has long columns ``a`` and ``b``; loops, repeated edges and both
    directions are allowed, edges with a null end are ignored. Returns ``id``
    and ``component``; an empty edge table gives an empty result.
    """
    edges = write_intermediate(_distinct_edges(edges), "component-edges")
    labels = None
    turn = 0
    while labels is None or not edges.isEmpty():
        priority = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("p"), F.col(c).alias("v"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = write_intermediate(
            both.groupBy("a").agg(F.min(priority("b")).alias("best")).select(
                F.col("a").alias("id"), F.least(F.col("best"), priority("a"))["v"].alias("root")
            ),
            "component-roots",
        )
        left, right = joined.toDF("a", "ra"), joined.toDF("b", "rb")
        edges = write_intermediate(
            _distinct_edges(
                edges.join(left, "a").join(right, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            ),
            "component-edges",
        )
        labels = joined if labels is None else write_intermediate(
            labels.join(joined.toDF("root", "next"), "root", "left").select(
                "id", F.coalesce("next", "root").alias("root")
            ),
            "component-labels",
        )
        turn += 1
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")
