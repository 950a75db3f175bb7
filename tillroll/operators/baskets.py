"""What is in the orders: how large they are, and which products they hold together.

An order is a distinct order key within a channel; its number is not needed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.subquery import one_row
from tillroll.operators.orders import ORDER_KEY
from tillroll.operators.quantiles import attach, interpolate, materialise, positions_at
from tillroll.session import write_intermediate


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Orders per channel, store and size, where size is the number of lines or the quantity.

    ``q1``, ``median`` and ``q3`` of the store's orders repeat on each of its rows.
    """
    orders = lines.groupBy("channel", *ORDER_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )
    groups = ["channel", "store_id", "measure"]
    sizes = materialise(
        orders.unpivot(["channel", "store_id"], ["lines", "quantity"], "measure", "size")
        .groupBy(*groups, "size").agg(F.count(F.lit(1)).alias("orders"))
    )
    counts = sizes.select(*groups, F.col("size").cast("double").alias("_v"), F.col("orders").alias("_w"))
    quartiles = positions_at(counts, [0.25, 0.5, 0.75], groups).select(
        *groups, *[interpolate(i).alias(name) for i, name in enumerate(["q1", "median", "q3"])]
    )
    return attach(sizes, quartiles, groups).select(*groups, "size", "orders", "q1", "median", "q3")


def bought_together(lines: DataFrame) -> DataFrame:
    """Ordered pairs of products that share orders, with confidence and lift.

    Orders with the same products are counted before pairs are formed, so the
    pairs grow with the number of different baskets and not with the orders.
    """
    baskets = write_intermediate(
        lines.groupBy(*ORDER_KEY).agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("orders")),
        "baskets",
    )
    single = baskets.select("products", "orders", F.explode("products").alias("product_id"))
    holding = materialise(single.groupBy("product_id").agg(F.sum("orders").alias("_holding")))
    pairs = (
        single.select("product_id", F.explode("products").alias("other_id"), "orders")
        .where(F.col("product_id") != F.col("other_id"))
        .groupBy("product_id", "other_id").agg(F.sum("orders").alias("orders"))
    )
    total = one_row(baskets.agg(F.sum("orders").alias("n")))["n"]
    both = pairs.join(holding, "product_id").join(holding.toDF("other_id", "_other"), "other_id")
    ratio = lambda a, b: a.cast("double") / b.cast("double")
    return both.select(
        "product_id", "other_id", "orders", ratio(F.col("orders"), F.col("_holding")).alias("confidence"),
        (ratio(F.col("orders"), F.col("_holding")) * ratio(total, F.col("_other"))).alias("lift"),
    )


def frequent_baskets(lines: DataFrame, min_support: float = 0.0001) -> DataFrame:
    """All sets of three or more products held together by at least two orders and ``min_support`` of all.

    Sets are grown from prefix trees of the baskets, which Spark deals by
    product, so no set is formed that is not frequent. Orders of one or two
    products count towards the share, but hold no such set and grow no tree.
    """
    orders = write_intermediate(
        lines.groupBy(*ORDER_KEY).agg(F.collect_set("product_id").alias("products")).select("products"), "order-products"
    )
    total = orders.count()
    baskets = orders.where(F.size("products") >= 3).repartition("products")
    # The share is set a little low, as it is rounded up to whole orders; the exact bounds follow.
    least = max(min_support * total * (1 - 1e-9), 1.5)
    share = min(1.0, least / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="products", minSupport=share).fit(baskets).freqItemsets
    support = F.col("freq") / F.lit(float(total))
    return found.where((F.size("items") >= 3) & (F.col("freq") >= 2) & (support >= min_support)).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("orders"), support.alias("support")
    )
