"""How much customers will buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.subquery import one_row
from tillroll.operators.orders import ORDER_KEY
from tillroll.session import write_intermediate


def expected_purchases(lines: DataFrame, span: int = 90, memory: int = 360) -> DataFrame:
    """Orders that each customer of ``lines`` is expected to place in the next ``span`` days.

    A customer's rate of orders over the last ``memory`` days is drawn towards
    the rate of all customers, the more so the shorter they are known: the
    credibility estimate, whose weights follow from how much rates differ
    between customers. The order that made somebody a customer doesn't count
    towards the rate. ``backtest`` is the same estimate made ``span`` days
    earlier, and ``actual`` what was bought since.
    """
    days = write_intermediate(
        lines.select(*ORDER_KEY).distinct()
        .groupBy("customer_id", F.to_date("time").alias("date")).agg(F.count(F.lit(1)).alias("orders")),
        "customer-days",
    )
    last = one_row(days.agg(F.max("date").alias("date")))["date"]
    aged = days.withColumn("age", F.date_diff(last, F.col("date")))
    known = F.max("age")
    recent = F.sum(F.when(F.col("age") < memory, F.col("orders")).otherwise(0))
    histories = write_intermediate(
        aged.withColumn("back", F.explode(F.array(F.lit(0), F.lit(span)))).withColumn("age", F.col("age") - F.col("back"))
        .where(F.col("age") >= 0).groupBy("customer_id", "back").agg(
            (recent - F.when(known < memory, 1).otherwise(0)).cast("double").alias("orders"),
            (F.least(known, F.lit(memory)) / span).cast("double").alias("spans"),
        ),
        "order-histories",
    )
    overall = histories.groupBy("back").agg((F.sum("orders") / F.greatest(F.sum("spans"), F.lit(1e-9))).alias("mean"))
    # Orders spread around the mean by chance, and beyond that because customers differ.
    chance = F.col("mean") * F.col("spans")
    differing = histories.join(F.broadcast(overall), "back").groupBy("back", "mean").agg(
        (F.sum((F.col("orders") - chance) ** 2 - chance) / F.greatest(F.sum(F.col("spans") ** 2), F.lit(1e-9))).alias("variance")
    )
    # Without measurable differences everybody gets the common rate.
    weight = F.col("mean") / F.greatest("variance", F.lit(1e-9))
    estimate = F.when(F.col("mean") > 0, (F.col("orders") + weight * F.col("mean")) / (F.col("spans") + weight)).otherwise(0.0)
    rated = histories.join(F.broadcast(differing), "back").select("customer_id", "back", estimate.alias("rate"))
    at = lambda back: F.max(F.when(F.col("back") == back, F.col("rate")))
    bought = aged.groupBy("customer_id").agg(F.sum(F.when(F.col("age") < span, F.col("orders")).otherwise(0)).alias("actual"))
    return bought.join(
        rated.groupBy("customer_id").agg(at(span).alias("backtest"), at(0).alias("expected")), "customer_id"
    )
