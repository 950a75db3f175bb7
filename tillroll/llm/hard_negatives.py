"""Hard negatives for contrastive training, by threshold joins over an inverted index.

For every anchor we want its closest vectors of the same label (positives) and,
for each of them, the closest vectors of other labels within a window below the
positive's score. Both are threshold joins: find all rows whose inner product
with an anchor reaches a threshold.

Anchors and rows are dealt into blocks, and each pair of blocks is one small
task. It builds an inverted index of its rows, dimension by dimension. By
Cauchy-Schwarz, what the last dimensions can add to a score is at most the
product of both vectors' remaining norms; where that stays below the threshold,
a row's last dimensions are left out of the index. Partial scores are summed up
from the index, pairs that can no longer reach the threshold are given up, and
only the others are scored in full.

The first thresholds come from a share of the rows, dealt by a hash: the best
score found there is a demanding start, and the last one needed there is sure
to be reached often enough. Windows that do not fill at the first threshold are
searched again at the second.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

ANCHOR_BLOCK = 1024
ROW_BLOCK = 4096
PILOT_SHARE = 32
DIMENSIONS_AT_ONCE = 16
LIMIT = 1 << 62


def remaining_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of every row from each dimension on; the last column, past the end, is zero."""
    squares = np.square(rows.astype(np.float64))[:, ::-1].cumsum(axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(rows), 1))]))


def scores_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that may reach any anchor's ``least`` score, and their exact scores with all anchors.

    Both matrices hold integers. No pair that reaches its threshold is missing.
    """
    order = np.argsort(-np.square(anchors.astype(np.float64)).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    of_anchor, of_row = remaining_norms(anchors), remaining_norms(rows)
    largest = of_anchor[:, 0].max() * of_row[:, 0].max()
    slack = 0.5 + 1e-9 * largest
    kind = np.float64 if largest < 1 << 52 else np.int64  # floating point is faster, and exact up to here
    anchors, rows = anchors.astype(kind), rows.astype(kind)

    # A row is listed under its first dimensions, as far as the rest could still lift it to a threshold.
    listed = (of_anchor.max(axis=0) * of_row + slack >= least.min()).sum(axis=1)
    listed = np.minimum(-(-listed // DIMENSIONS_AT_ONCE) * DIMENSIONS_AT_ONCE, rows.shape[1])
    left = np.flatnonzero((of_anchor[:, 0].max() * of_row[:, 0] + slack) >= least.min())
    partial = np.zeros((len(anchors), len(left)), kind)
    for start in range(0, rows.shape[1], DIMENSIONS_AT_ONCE):
        end = min(start + DIMENSIONS_AT_ONCE, rows.shape[1])
        postings = np.flatnonzero(listed[left] > start)
        partial[:, postings] += anchors[:, start:end] @ rows[left[postings], start:end].T
        seen = np.minimum(listed[left], end)
        bound = partial + of_anchor[:, seen] * of_row[left, seen] + slack
        alive = (bound >= least[:, None]).any(axis=0)
        left, partial = left[alive], partial[:, alive]
    unlisted = np.where(np.arange(rows.shape[1]) >= listed[left, None], rows[left], 0)
    return left, (partial + anchors @ unlisted.T).astype(np.int64)


def search_block(wanted: pd.DataFrame, rows: pd.DataFrame, count: int, same_label: bool) -> pd.DataFrame:
    """For each wanted window, the ``count`` best of these rows at or above its threshold."""
    columns = ["anchor", "window", "id", "score"]
    if wanted.empty or rows.empty:
        return pd.DataFrame(columns=columns)
    rows = rows.sort_values("id", kind="stable", ignore_index=True)
    wanted = wanted.sort_values("anchor", kind="stable", ignore_index=True)
    number, _ = pd.factorize(wanted["anchor"])
    first = np.flatnonzero(~wanted["anchor"].duplicated())
    least = wanted.groupby(number)["least"].min().to_numpy()
    left, scores = scores_above(
        np.stack(wanted["vector"].iloc[first].to_list()), np.stack(rows["vector"].to_list()), least
    )
    left_order = np.argsort(left)
    left, scores = left[left_order], scores[:, left_order]
    labels, ids = rows["label"].to_numpy()[left], rows["id"].to_numpy()[left]
    found = []
    for _, part in wanted.groupby("window"):
        at, part_scores = number[part.index], scores[number[part.index]]
        fits = (labels == part["label"].to_numpy()[:, None]) == same_label
        fits &= ids != part["anchor"].to_numpy()[:, None]
        fits &= (part_scores >= part["least"].to_numpy()[:, None]) & (part_scores <= part["high"].to_numpy()[:, None])
        want, row = np.nonzero(fits)
        order = np.lexsort((row, -part_scores[want, row], want))
        want, row = want[order], row[order]
        best = np.arange(len(want)) - np.searchsorted(want, want) < count
        want, row = want[best], row[best]
        found.append(pd.DataFrame({
            "anchor": part["anchor"].to_numpy()[want], "window": part["window"].to_numpy()[want],
            "id": ids[row], "score": part_scores[want, row],
        }))
    return pd.concat(found)[columns]


def _search(wanted: DataFrame, rows: DataFrame, blocks: tuple[int, int], count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows of every window at or above its threshold, over all pairs of blocks."""
    keys = ["length", "anchor_block", "row_block"]
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    left = wanted.select(
        "*", F.size("vector").alias("length"), F.pmod(F.xxhash64("anchor"), F.lit(blocks[0])).cast("int").alias("anchor_block"),
        every(blocks[1]).alias("row_block"),
    )
    right = rows.select(
        "*", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks[1])).cast("int").alias("row_block"),
        every(blocks[0]).alias("anchor_block"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: search_block(a, b, count, same_label), f"anchor {kind}, window int, id {kind}, score long"
    )
    best = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return write_intermediate(found, "hard-negatives-found")


def best_in_windows(wanted: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows (all, if fewer) of every wanted window, numbered in ``rank``.

    ``wanted`` has anchor, label, vector, window, low and high; ``rows`` has id,
    label and vector. Scores are inner products within low and high, higher
    first, then smaller ids. Rows of other lengths than the anchor's are never
    found.
    """
    windows, size = wanted.count(), rows.count()
    blocks = max(1, -(-windows // ANCHOR_BLOCK)), max(1, -(-size // ROW_BLOCK))
    in_pilot = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PILOT_SHARE)) == 0
    pilot = _search(
        wanted.withColumn("least", F.col("low")), rows.where(in_pilot), (blocks[0], max(1, blocks[1] // PILOT_SHARE)),
        count, same_label,
    )
    thresholds = pilot.groupBy("anchor", "window").agg(
        F.max("score").alias("start"), F.when(F.count(F.lit(1)) >= count, F.min("score")).alias("sure")
    )
    wanted = write_intermediate(
        wanted.join(thresholds, ["anchor", "window"], "left")
        .withColumn("sure", F.coalesce("sure", "low")).withColumn("least", F.coalesce("start", "low")).drop("start"),
        "hard-negatives-wanted",
    )
    found = _search(wanted.drop("sure"), rows, blocks, count, same_label)
    filled = found.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("filled"))
    again = write_intermediate(
        wanted.join(filled, ["anchor", "window"], "left")
        .where((F.coalesce("filled", F.lit(0)) < count) & (F.col("sure") < F.col("least")))
        .withColumn("least", F.col("sure")).drop("sure", "filled"),
        "hard-negatives-again",
    )
    if again.isEmpty():
        return found
    return found.join(again, ["anchor", "window"], "left_anti").unionByName(
        _search(again, rows, blocks, count, same_label)
    )


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``is_anchor`` is a condition on the columns of ``vectors``. Components are
    multiplied by ``scale`` and rounded down, so that scores, inner products,
    are whole numbers and the same everywhere. An anchor's positives are the
    ``positives`` best other rows of its label. For each of them the
    ``negatives`` best rows of other labels are returned whose score is
    between ``low_percent`` and ``high_percent`` of the positive's. Higher
    scores come first, ties by id; where fewer exist, all are returned.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null id, label or vector, with a null or
    non-finite component, or so long that scores would not fit a 64-bit
    integer (a squared norm of 2^62 after scaling) take no part. Vectors of
    different lengths are never compared. A repeated row counts as often as it
    occurs, but never as a partner of its own id, and an anchor's id is served
    once. Other columns are not read.
    """
    vector = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    odd = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = write_intermediate(
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull())
        .where(~odd)
        .select(
            F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(norm < float(LIMIT)),
        "hard-negatives-rows",
    )
    anchors = rows.where("is_anchor").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = anchors.select("anchor", "own.label", "own.vector")
    rows = rows.drop("is_anchor")
    whole = anchors.select("*", F.lit(0).alias("window"), F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high"))
    chosen = best_in_windows(whole, rows, positives, same_label=True).select(
        "anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Hundredths of a score, without leaving the range of a long.
    rest = F.pmod("positive_score", F.lit(100))
    hundredth = F.expr("positive_score div 100") - F.when(F.col("positive_score") % 100 < 0, 1).otherwise(0)
    windows = chosen.join(anchors, "anchor").select(
        "anchor", "label", "vector", "window",
        (hundredth * low_percent + F.ceil(rest * low_percent / 100)).alias("low"),
        (hundredth * high_percent + F.floor(rest * high_percent / 100)).alias("high"),
    )
    found = best_in_windows(write_intermediate(windows, "hard-negatives-windows"), rows, negatives, same_label=False)
    return found.join(chosen, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
