"""Reports over every mix of dimensions, and over the hours of the week."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_total, month_start, round_money
from tillroll.operators.orders import ORDER_KEY

DIMENSIONS = ["store_id", "category", "month"]


def sales_cube(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct buyers for every selection of store, product category and month.

    ``selection`` names the selected dimensions (``all`` for none); the others
    are null. Products missing from the catalogue have a null category. Lines
    are first summed up per buyer, store, product and month. These sums are dealt
    by buyer, so that each task counts its own buyers once in every combination,
    and only the combinations' totals are shuffled after that.
    """
    category = product.groupBy(F.col("id").alias("product_id")).agg(F.min("category").alias("category"))
    by_product = lines.groupBy("store_id", "product_id", month_start(F.to_date("time")).alias("month"), "customer_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(line_total()).alias("total")
    )
    sums = [F.sum("quantity").alias("quantity"), F.sum("total").alias("total")]
    finest = (
        by_product.join(category, "product_id", "left").repartition("customer_id")
        .groupBy(*DIMENSIONS, "customer_id").agg(*sums)
    )
    selections = [chosen for size in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, size)]
    mixes = F.array(*[
        F.struct(F.lit(",".join(chosen) or "all").alias("selection"), *[F.when(F.lit(d in chosen), F.col(d)).alias(d) for d in DIMENSIONS])
        for chosen in selections
    ])
    return (
        finest.select("customer_id", "quantity", "total", F.inline(mixes))
        .groupBy("selection", *DIMENSIONS, "customer_id").agg(*sums)
        .groupBy("selection", *DIMENSIONS)
        .agg(F.sum("quantity").alias("quantity"), round_money(F.sum("total")).alias("total"), F.count("customer_id").alias("customers"))
    )


def busy_hours(lines: DataFrame) -> DataFrame:
    """Orders per store, weekday (1 is Monday) and hour: their number, mean a day and most on one day.

    Days without orders count, from the store's first to its last sale.
    """
    day = F.to_date("time")
    period = lines.groupBy("store_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    hourly = (
        lines.select(*ORDER_KEY).distinct().groupBy("store_id", day.alias("date"), F.hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .groupBy("store_id", (F.weekday("date") + 1).alias("weekday"), "hour")
        .agg(F.sum("orders").alias("orders"), F.max("orders").alias("most_orders"))
    )
    # Days from the first sale to the weekday's first date; then one more date every seven days.
    ahead = F.pmod(F.col("weekday") - 1 - F.weekday("first"), F.lit(7))
    days = F.floor((F.datediff("last", "first") - ahead) / 7) + 1
    return hourly.join(period, "store_id").withColumn("days", days.cast("long")).select(
        "store_id", "weekday", "hour", "orders", "days",
        (F.col("orders").cast("double") / F.col("days")).alias("mean_orders"), "most_orders",
    )
