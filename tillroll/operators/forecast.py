"""Daily revenue forecast per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import MONEY, line_total, round_money
from tillroll.functions.subquery import one_row
from tillroll.operators.quantiles import materialise

WEEKS = 4


def store_sales_forecast(sales: DataFrame) -> DataFrame:
    """Forecast of each store's revenue for four weeks, and of the last four for comparison.

    A day is forecast as the mean of its weekday over the four weeks before the
    forecast starts, days without sales counting as 0. ``actual`` is null for
    days after the last sale of any store.
    """
    span = 7 * WEEKS
    daily = materialise(
        sales.groupBy("store_id", F.to_date("time").alias("date")).agg(round_money(F.sum(line_total())).alias("revenue"))
    )
    last = one_row(daily.agg(F.max("date").alias("date")))["date"]
    # "back" is how many days before the last sale a forecast starts; "step" counts days from there.
    age = F.date_diff(last, F.col("date")) - F.col("back")
    weekdays = (
        daily.withColumn("back", F.explode(F.array(F.lit(span), F.lit(0)))).withColumn("_age", age)
        .where(F.col("_age").between(0, span - 1))
        .groupBy("store_id", "back", F.pmod(-F.col("_age"), F.lit(7)).alias("_weekday"))
        .agg((F.sum("revenue").cast("double") / WEEKS).alias("_mean"))
    )
    days = (
        daily.select("store_id").distinct()
        .withColumn("back", F.explode(F.array(F.lit(span), F.lit(0))))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(span))))
        .withColumn("_weekday", F.pmod(F.col("step"), F.lit(7)))
        .withColumn("date", F.date_add(last, F.col("step") - F.col("back")))
    )
    sold = F.when(F.col("back") > 0, F.coalesce("revenue", F.lit(0))).cast(MONEY)
    return (
        days.join(weekdays, ["store_id", "back", "_weekday"], "left").join(daily, ["store_id", "date"], "left")
        .select("store_id", "date", sold.alias("actual"), F.coalesce("_mean", F.lit(0.0)).alias("forecast"))
    )
