"""Recency, frequency and monetary (RFM) segmentation of B2C customers.

Metrics come from numbered B2C lines. By default they are counted at line
grain, as the segmentation was first defined: every line adds 1 to frequency
and its whole order's total to monetary, so a three-line order worth 10.00
adds 3 and 30.00. ``grain="order"`` counts orders and true spend instead.

Scores: R is the quintile of each customer's position when sorted by recency
(5 = most recent); F and M are quintiles of the values (5 = highest), equal
values sharing a score. Quintile edges sit at interpolated positions
``j (n - 1) / 5``; as with the quantile cut these scores mirror, two equal
edges make the binning ambiguous and the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import MONEY, score_code, whole_days_between
from tillroll.operators.ordering import sequence_rows
from tillroll.operators.orders import ORDER_KEY
from tillroll.operators.quantiles import (
    approx_grid,
    attach,
    interpolate,
    materialise,
    positions_at,
    value_counts,
    value_near,
)
from tillroll.operators.summaries import held_measures

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def rfm_metrics(
    lines: DataFrame, as_of: str = "2022-05-01", grain: str = "line"
) -> DataFrame:
    """Recency, frequency and monetary value per customer of numbered lines.

    ``lines`` are the lines of one channel (no ``channel`` column needed),
    numbered or not: orders are grouped on the full order key. Lines are
    first reduced to orders (line count, rounded total, time), so no
    line-to-order join is needed; per-customer aggregation then uses map-side
    partial sums, which keeps a very heavy customer cheap. Orders that hold
    their lines (``number_orders``) are taken as they are.
    """
    if grain not in ("line", "order"):
        raise ValueError("grain must be 'line' or 'order'")
    if "lines" in lines.columns:
        orders = lines.select(
            "customer_id", F.size("lines").cast(T.LongType()).alias("_lines"),
            held_measures()[1].alias("_total"), F.col("time").alias("_time"),
        )
    else:
        orders = lines.groupBy(*ORDER_KEY).agg(
            F.count(F.lit(1)).alias("_lines"),
            F.round(F.sum(F.col("quantity") * F.col("price")), 2).cast(MONEY).alias("_total"),
            F.max("time").alias("_time"),
        )
    if grain == "line":
        frequency = F.sum("_lines")
        monetary = F.sum(F.col("_lines") * F.col("_total"))
    else:
        frequency = F.count(F.lit(1))
        monetary = F.sum("_total")
    per_customer = orders.groupBy("customer_id").agg(
        F.max("_time").alias("_last"),
        frequency.cast(T.LongType()).alias("frequency"),
        monetary.cast(MONEY).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        whole_days_between("_last", as_of).cast(T.LongType()).alias("recency"),
        "frequency",
        "monetary",
    )


def _edge_parameters(rfm: DataFrame) -> DataFrame:
    """One row: n, the four inner F and M edges, and whether all edges are distinct."""
    metrics = rfm.select(
        F.explode(
            F.array(
                F.struct(F.lit("F").alias("m"), F.col("frequency").cast("double").alias("v")),
                F.struct(F.lit("M").alias("m"), F.col("monetary").cast("double").alias("v")),
            )
        ).alias("x")
    ).select("x.m", "x.v")
    pos = positions_at(value_counts(metrics, "v", ["m"]), QUINTILES, ["m"])
    interp = [interpolate(j) for j in range(6)]
    distinct = F.lit(True)
    for j in range(5):
        distinct = distinct & (interp[j] < interp[j + 1])
    per_metric = pos.select(
        "m",
        "n",
        *[F.col(f"lo_{j}").alias(f"e{j}") for j in range(1, 5)],
        distinct.alias("ok"),
    )

    def of(metric: str, c: str) -> Column:
        return F.max(F.when(F.col("m") == metric, F.col(c)))

    # Two rows (F and M) folded into one record; no join.
    return per_metric.agg(
        of("F", "n").alias("n"),
        *[of("F", f"e{j}").alias(f"f{j}") for j in range(1, 5)],
        *[of("M", f"e{j}").alias(f"m{j}") for j in range(1, 5)],
        F.bool_and(F.when(F.col("m") == "F", F.col("ok"))).alias("f_ok"),
        F.bool_and(F.when(F.col("m") == "M", F.col("ok"))).alias("m_ok"),
    ).where(F.col("n").isNotNull())


def _score(value: str, prefix: str) -> Column:
    v = F.col(value).cast("double")
    below = [F.when(F.col(f"{prefix}{j}") < v, 1).otherwise(0) for j in range(1, 5)]
    return F.lit(1) + below[0] + below[1] + below[2] + below[3]


def _recency_score() -> Column:
    bins = F.greatest(
        F.lit(1),
        F.ceil(F.lit(5) * (F.col("_r") - 1) / F.greatest(F.col("n") - 1, F.lit(1))),
    )
    return F.lit(6) - bins


def _scored(rfm: DataFrame, params: DataFrame, checked: bool) -> DataFrame:
    ranked = sequence_rows(
        rfm, [F.col("recency").asc(), F.col("frequency").desc(), F.col("customer_id").asc()],
        name="_r",
    )
    # ``params`` has one row; its values reach every customer as a scalar subquery.
    both = attach(ranked, params, ())
    r, f, m = _recency_score(), _score("frequency", "f"), _score("monetary", "m")
    if checked:
        ok = (F.col("n") > 1) & F.col("f_ok") & F.col("m_ok")
        fail = F.raise_error(F.lit("repeated quantile edge: RFM scores are not defined"))
        r = F.when(ok, r).otherwise(fail)
    return both.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        r.cast(T.IntegerType()).alias("R"),
        f.cast(T.IntegerType()).alias("F"),
        m.cast(T.IntegerType()).alias("M"),
    )


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Add R, F and M scores 1..5; fails on a repeated quintile edge (always when n = 1).

    The metrics (one row per customer) are materialised once, since both the
    recency ranking and the quintile edges read them.
    """
    rfm = materialise(rfm)
    return _scored(rfm, _edge_parameters(rfm), checked=True)


def approx_rfm_scores(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM scores with approximate F and M quintile edges, for very many customers.

    Edges come from ``percentile_approx`` (mergeable sketches, no sort), each
    a real value within about ``n / accuracy`` positions of the exact edge.
    R stays exact. Repeated edges are accepted.
    """
    rfm = materialise(rfm)
    grids = rfm.agg(
        F.count(F.lit(1)).alias("n"),
        approx_grid(F.col("frequency").cast("double"), accuracy).alias("_f"),
        approx_grid(F.col("monetary").cast("double"), accuracy).alias("_m"),
    )
    edge = lambda grid, j: value_near(grid, F.floor((F.col("n") - 1) * j / 5), "n")
    edges = grids.select(
        "n",
        *[edge("_f", j).alias(f"f{j}") for j in range(1, 5)],
        *[edge("_m", j).alias(f"m{j}") for j in range(1, 5)],
    )
    return _scored(rfm, edges, checked=False)


def segment_label(recency: Column, frequency: Column) -> Column:
    """Segment of a customer by R and F score; the spellings are the published labels.

    Customers not seen for long (R 1 or 2) are told apart by how often they
    used to come, recent ones (R 4 or 5) by how often they come already.
    """
    lost, fading, recent = recency <= 2, recency == 3, recency >= 4
    return (
        F.when(lost & (frequency == 5), "cant_loose")
        .when(lost & (frequency >= 3), "at_Risk")
        .when(lost, "hibernating")
        .when(fading & (frequency <= 2), "about_to_sleep")
        .when(fading & (frequency == 3), "need_attention")
        .when(recent & frequency.isin(2, 3), "potential_loyalists")
        .when((recency == 5) & (frequency >= 4), "champions")
        .when(frequency >= 4, "loyal_customers")
        .when(recency == 4, "promising")
        .when(recency == 5, "new_customers")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add ``RFM`` (R digit then F digit) and its segment label; M is not used."""
    return scores.withColumns({"RFM": score_code("R", "F"), "segment": segment_label(F.col("R"), F.col("F"))})


def segment_migration(lines: DataFrame, earlier: str, as_of: str) -> DataFrame:
    """Customers per pair of segments, as of ``earlier`` and as of ``as_of``.

    The earlier segments use only lines from before that day's midnight;
    ``from_segment`` is null for customers who had none.
    """
    segments = lambda part, day: rfm_segments(rfm_scores(rfm_metrics(part, day)))
    before = segments(lines.where(F.col("time") < F.lit(earlier).cast("timestamp_ntz")), earlier)
    return (
        segments(lines, as_of).select("customer_id", F.col("segment").alias("to_segment"))
        .join(before.select("customer_id", F.col("segment").alias("from_segment")), "customer_id", "left")
        .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    )


def segment_count(segments: DataFrame) -> DataFrame:
    """Customers per non-empty segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("count"))
