"""The order in which customers come to buy new kinds of products."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import write_intermediate


def purchase_sequences(lines: DataFrame, product: DataFrame, min_support: float = 0.05, longest: int = 3) -> DataFrame:
    """Product categories that customers came to buy one after another.

    A customer goes a ``path`` (``A > B > C``) if the first purchase of each of
    its categories was later than that of the category before; others may lie
    between. Paths of up to ``longest`` categories are returned that at least
    two ``customers`` and ``min_support`` of all went. ``continued`` is their
    share of those who went the path without its last category. Products
    missing from the catalogue are left out, and so are customers who bought
    nothing else.

    A customer's history holds each category once, however much was bought.
    Paths are grown from the histories behind frequent shorter ones, which Spark
    deals out by path, so none is counted whose beginning is rare.
    """
    category = product.groupBy(F.col("id").alias("product_id")).agg(F.min("category").alias("category"))
    first = (
        lines.groupBy("customer_id", "product_id").agg(F.min("time").alias("time")).join(category, "product_id")
        .groupBy("customer_id", "category").agg(F.min("time").alias("time"))
    )
    at_once = first.groupBy("customer_id", "time").agg(F.collect_list("category").alias("categories"))
    in_order = F.sort_array(F.collect_list(F.struct("time", "categories")))["categories"]
    histories = write_intermediate(at_once.groupBy("customer_id").agg(in_order.alias("sequence")), "first-purchases")
    total = histories.count()
    # The share is set a little low, as it is rounded up to whole customers; the exact bounds follow.
    share = min(1.0, max(min_support * (1 - 1e-9), 1.5 / max(total, 1)))
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(histories)
    paths = write_intermediate(
        found.where(F.forall("sequence", lambda step: F.size(step) == 1))
        .select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers")),
        "purchase-paths",
    )
    shorter = paths.select(F.col("steps").alias("before"), F.col("customers").alias("came_so_far"))
    support = F.col("customers") / F.lit(float(max(total, 1)))
    return (
        paths.withColumn("before", F.slice("steps", F.lit(1), F.size("steps") - 1)).join(shorter, "before", "left")
        .where((F.col("customers") >= 2) & (support >= min_support))
        .select(
            F.array_join("steps", " > ").alias("path"), F.size("steps").alias("length"), "customers", support.alias("support"),
            (F.col("customers") / F.coalesce("came_so_far", F.lit(total)).cast("double")).alias("continued"),
        )
    )
