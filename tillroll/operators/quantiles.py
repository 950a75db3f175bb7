"""Exact quantiles, quantile bins and box-plot statistics that scale.

``percentile`` keeps every distinct value of a group in one task, which is
fine for ages but not for spend over very many customers. Here values are
first counted (map-side combining collapses repeats), the counts get a
distributed running total in value order, and the value at any sorted
position is found with a conditional ``min`` aggregate -- no group is ever
gathered in one place.

Positions follow linear interpolation: quantile ``p`` of ``n`` sorted values
sits at zero-based position ``p * (n - 1)``. Positions are computed with
integer arithmetic from the fraction ``p`` so that, for example, 0.6 * 5 is
exactly 3.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.subquery import one_row
from tillroll.operators.ordering import running_total
from tillroll.session import checkpoint_root


def attach(df: DataFrame, stats: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the columns of a per-group statistics table to every row of ``df``.

    With groups, a broadcast equi-join on the group columns (one row per
    group of a small, fixed set); without groups, ``stats`` has one row and
    its values arrive as a scalar subquery, with no join at all.
    """
    groups = list(group_by)
    if groups:
        return df.join(F.broadcast(stats), groups)
    row = one_row(stats)
    return df.withColumns({c: row[c] for c in stats.columns})


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one small derived table (value counts, per-customer metrics)
    feeds several branches, so the upstream plan runs once instead of once
    per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def value_counts(df: DataFrame, value: str | Column, group_by: Sequence[str] = ()) -> DataFrame:
    """Non-null values (as double) and how often each occurs, per group: (groups, _v, _w)."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*group_by, v.cast(T.DoubleType()).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*group_by, "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def _fractions(probs: Sequence[float]) -> list[Fraction]:
    """Probabilities as the fractions they are written as, exact to nine decimals; 1/3 stays 1/3."""
    return [Fraction(str(p)).limit_denominator(10**9) for p in probs]


def positions_at(
    counts: DataFrame, probs: Sequence[float], group_by: Sequence[str] = ()
) -> DataFrame:
    """Per group: ``n`` and, for each prob i, ``lo_i``/``hi_i``/``frac_i``.

    ``lo_i`` is the value at zero-based position ``floor(p (n-1))``, ``hi_i``
    the value one position later (equal to ``lo_i`` at the end), and
    ``frac_i`` the interpolation weight. Input is a ``value_counts`` table.

    ``group_by`` names a small, fixed set of groups (measures, metrics,
    segments): the one-row-per-group targets table is broadcast. The values
    themselves are never gathered: positions come from a distributed running
    total and each target is a conditional ``min`` aggregate.
    """
    groups = list(group_by)
    cum = running_total(counts, ["_v"], "_w", partition_by=groups, name="_cum")
    sizes = cum.groupBy(*groups).agg(F.max("_cum").alias("n"))
    fr = _fractions(probs)
    targets = sizes
    for i, p in enumerate(fr):
        scaled = (F.col("n") - 1) * F.lit(p.numerator)
        targets = targets.withColumns(
            {
                f"_lo_pos{i}": F.floor(scaled / F.lit(p.denominator)).cast(T.LongType()),
                f"frac_{i}": (scaled % F.lit(p.denominator)).cast(T.DoubleType())
                / F.lit(float(p.denominator)),
            }
        )
        targets = targets.withColumn(
            f"_hi_pos{i}", F.least(F.col(f"_lo_pos{i}") + 1, F.col("n") - 1)
        )
    # One row per group: broadcast is bounded by the number of groups.
    joined = attach(cum, targets, groups)
    aggs = []
    for i in range(len(fr)):
        # Value at zero-based position t: the first value whose running count exceeds t.
        aggs.append(F.min(F.when(F.col("_cum") > F.col(f"_lo_pos{i}"), F.col("_v"))).alias(f"lo_{i}"))
        aggs.append(F.min(F.when(F.col("_cum") > F.col(f"_hi_pos{i}"), F.col("_v"))).alias(f"hi_{i}"))
    found = joined.groupBy(*groups).agg(*aggs)
    keep = ["n"] + [f"frac_{i}" for i in range(len(fr))]
    result = attach(found, targets.select(*groups, *keep), groups)
    # One row per group, read by several branches downstream: computed once.
    return materialise(result)


def interpolate(i: int) -> Column:
    """Linearly interpolated quantile ``i`` from a ``positions_at`` row."""
    lo, hi, frac = F.col(f"lo_{i}"), F.col(f"hi_{i}"), F.col(f"frac_{i}")
    return F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group: (groups, n, names...)."""
    pos = positions_at(value_counts(df, value, group_by), probs, group_by)
    return pos.select(*group_by, "n", *[interpolate(i).alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, value: str | Column, group_by: Sequence[str] = ()) -> DataFrame:
    """Box-plot statistics per group with at least one non-null value.

    Quartiles interpolate linearly; whiskers are the furthest values within
    1.5 IQR of the quartiles; outliers counts the values beyond them. The
    per-group fences (one row per group of a small, fixed set) are broadcast
    onto the value counts, which are written once and read by every branch.
    """
    groups = list(group_by)
    counts = materialise(value_counts(df, value, groups))
    quart = positions_at(counts, [0.25, 0.5, 0.75], groups).select(
        *groups,
        "n",
        interpolate(0).alias("q1"),
        interpolate(1).alias("median"),
        interpolate(2).alias("q3"),
    )
    fences = quart.withColumns(
        {
            "_low": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_high": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    joined = attach(counts, fences.select(*groups, "_low", "_high"), groups)
    whiskers = joined.groupBy(*groups).agg(
        F.min(F.when(F.col("_v") >= F.col("_low"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_high"), F.col("_v"))).alias("upper_whisker"),
    )
    stats = quart.join(whiskers, groups) if groups else attach(quart, whiskers, groups)
    outside = attach(counts, stats.select(*groups, "lower_whisker", "upper_whisker"), groups)
    outliers = outside.groupBy(*groups).agg(
        F.sum(
            F.when(
                (F.col("_v") < F.col("lower_whisker")) | (F.col("_v") > F.col("upper_whisker")),
                F.col("_w"),
            ).otherwise(F.lit(0))
        ).alias("outliers")
    )
    result = stats.join(outliers, groups) if groups else attach(stats, outliers, groups)
    return result.select(
        *groups,
        F.col("n").cast(T.LongType()).alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast(T.LongType()).alias("outliers"),
    )


GRID = 200


def approx_grid(value: str | Column, accuracy: int) -> Column:
    """Sketched quantiles of a column at ``GRID + 1`` evenly spaced probabilities."""
    return F.percentile_approx(value, F.array(*[F.lit(i / GRID) for i in range(GRID + 1)]), accuracy)


def value_near(grid: str, position: Column, n: str) -> Column:
    """Value of an ``approx_grid`` closest to a zero-based position among ``n`` sorted values.

    The sketch returns the value of rank ceil(p n). Half a position is added,
    so that the rank asked for is never the one before or after by rounding.
    """
    return F.get(F.col(grid), F.round((position + F.lit(0.5)) / F.col(n) * GRID).cast("int"))


def quantile_bins(
    df: DataFrame,
    value: str,
    q: int = 5,
    name: str = "bin",
    labels: Sequence[int] | None = None,
    check: bool = True,
) -> DataFrame:
    """Add ``name``: the quantile bin (1..q, or ``labels``) of ``value``.

    Edges sit at interpolated positions ``j (n - 1) / q``; bins are closed on
    the right and equal values share a bin. The bin is ``1 + number of inner
    edges strictly below the value``, where inner edge j is the value at
    zero-based position ``floor(j (n - 1) / q)``. With ``check`` the job fails
    when two interpolated edges coincide (always for a single row), since the
    bins are then ambiguous. Rows with a null value get a null bin.
    """
    counts = materialise(value_counts(df, value))
    pos = positions_at(counts, [j / q for j in range(q + 1)])
    interp = [interpolate(j) for j in range(q + 1)]
    distinct = F.lit(True)
    for j in range(q):
        distinct = distinct & (interp[j] < interp[j + 1])
    edges = pos.select(*[F.col(f"lo_{j}").alias(f"_e{j}") for j in range(1, q)], distinct.alias("_ok"))
    v = F.col(value).cast(T.DoubleType())
    bin_ = F.lit(1)
    for j in range(1, q):
        bin_ = bin_ + F.when(F.col(f"_e{j}") < v, 1).otherwise(0)
    if labels is not None:
        if len(labels) != q:
            raise ValueError("need one label per bin")
        lookup = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i + 1), F.lit(lab))])
        bin_ = lookup[bin_]
    if check:
        bin_ = F.when(F.col("_ok"), bin_).otherwise(
            F.raise_error(F.lit("repeated quantile edge: bins are not defined"))
        )
    out = attach(df, edges, ()).withColumn(name, F.when(v.isNotNull(), bin_))
    return out.drop(*[f"_e{j}" for j in range(1, q)], "_ok")
