"""Near-duplicate embeddings through an index of pivot permutations.

A vector is described by which of some reference vectors, the pivots, lie
nearest to it, in order. Vectors that are almost alike have almost the same
nearest pivots. Each pivot has an inverted list of the vectors near it; two
vectors are compared if they share enough pivots, and linked if their cosine
reaches the threshold.

Vectors that share ``shared`` of their ``nearest`` pivots must meet in the list
of one of their first ``nearest - shared + 1`` pivots, so only those are
listed, rarest pivots first, and each pair is judged in one list only: that of
the first pivot it shares. Long lists are compared in pairs of blocks spread
over the cluster. A block returns how many links each vector has and a chain
that connects them, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tillroll.llm.components import connected_components
from tillroll.session import write_intermediate

BLOCK = 256
LIST = ["label", "length", "pivot"]
APART = 0.8


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(distinct: DataFrame, pivots: int, nearest: int) -> dict[int, np.ndarray]:
    """For each vector length, up to ``pivots`` unit vectors, those near few others first.

    They come from a sample of eight times as many, chosen by a hash. Vectors
    close to a pivot do not become one: pivots from one large group of near
    copies would all be equally near to its members and tell them apart at random.
    """
    chosen = {}
    for (length,) in distinct.select(F.size("vector")).distinct().limit(100).collect():
        rows = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("rep"), "rep").limit(8 * pivots)
        sample = _unit(rows.select("vector").toPandas()["vector"])
        found = sample[:1]
        for vector in sample[1:]:
            if len(found) < pivots and (found @ vector).max() < APART:
                found = np.vstack([found, vector])
        ranked = np.argsort(-(found @ found.T), axis=1, kind="stable")[:, :nearest]
        chosen[length] = found[np.argsort(np.bincount(ranked.ravel(), minlength=len(found)), kind="stable")]
    return chosen


def nearest_pivots(vector: Column, pivots: dict[int, np.ndarray], nearest: int) -> Column:
    """Numbers of the nearest pivots, nearest first; all vectors of a length without pivots share one list."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def described(vectors: pd.Series) -> pd.Series:
        found = [np.zeros(1, np.int32)] * len(vectors)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            if length in pivots:
                at = np.flatnonzero(lengths == length)
                order = np.argsort(-(_unit(vectors.iloc[at]) @ pivots[length].T), axis=1, kind="stable")
                for i, row in zip(at, order[:, :nearest].astype(np.int32)):
                    found[i] = row
        return pd.Series(found, dtype=object)

    return described(vector)


def _roots(linked: np.ndarray) -> np.ndarray:
    """First member of each row's component in a square matrix of links."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def link_block(rows: pd.DataFrame, min_cosine: float, shared: int) -> pd.DataFrame:
    """Links among the rows of one pair of blocks: per vector with a link, their number and a vector to connect to."""
    rows = rows.sort_values("rep", kind="stable").reset_index(drop=True)
    pivot, one_block = rows["pivot"].iat[0], rows["low"].iat[0] == rows["high"].iat[0]
    near = np.zeros((len(rows), max(max(o) for o in rows["order"]) + 1), np.float32)
    for i, order in enumerate(rows["order"]):
        near[i, order] = 1
    enough = np.minimum(shared, near.sum(1).min())
    candidates = (near @ near.T >= enough) & (near[:, :pivot] @ near[:, :pivot].T == 0)
    if not one_block:
        block = rows["block"].to_numpy()
        candidates &= block[:, None] != block[None, :]
    unit = _unit(rows["vector"])
    linked = candidates & (unit @ unit.T >= min_cosine)
    np.fill_diagonal(linked, False)
    links = linked @ rows["copies"].to_numpy(np.int64)
    found = pd.DataFrame({"rep": rows["rep"], "links": links, "root": rows["rep"].to_numpy()[_roots(linked)]})
    return found[links > 0]


def block_pairs(listed: DataFrame) -> DataFrame:
    """Rows of all pivot lists, each in every pair of blocks (``low``, ``high``) that holds its own."""
    lists = write_intermediate(listed.groupBy(*LIST).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "pivot-list-sizes")
    return (
        listed.join(lists, LIST).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        # Dealt by block pairs; otherwise all pairs of a dense list could stay in the task of their pivot.
        .repartition(*LIST, "low", "high")
    )


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    pivots: int = 128,
    nearest: int = 8,
    shared: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is its own). Equal vectors are compared once and then
    counted as often as they occur. Vectors that are null, empty, zero or hold
    null or non-finite components, and those without a label, link with
    nothing; so do vectors of different lengths. Links are never wrong, but a
    pair that shares fewer than ``shared`` of ``nearest`` pivots is missed.
    Other columns are not read.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    valid = F.coalesce(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    distinct = write_intermediate(
        rows.where(valid).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        "vectors-distinct",
    )
    order = nearest_pivots(F.col("vector"), choose_pivots(distinct, pivots, nearest), nearest)
    first = lambda o: F.slice(F.array_sort(o), 1, F.greatest(F.lit(1), F.size(o) - shared + 1))
    listed = write_intermediate(
        distinct.withColumn("order", order).withColumn("pivot", F.explode(first(F.col("order")))), "pivot-lists"
    )
    paired = block_pairs(listed.withColumn("length", F.size("vector")))
    found = write_intermediate(
        paired.groupBy(*LIST, "low", "high").applyInPandas(
            lambda group: link_block(group, min_cosine, shared),
            f"rep {distinct.schema['rep'].dataType.simpleString()}, links long, root {distinct.schema['rep'].dataType.simpleString()}",
        ),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = write_intermediate(
        distinct.join(counted, "rep", "left").join(groups, distinct["rep"] == groups["id"], "left").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        ),
        "vectors-named",
    )
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (
        rows.where(valid).join(named, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)
    )
