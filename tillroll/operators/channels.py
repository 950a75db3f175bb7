"""Separation of heavy accounts (B2B) from ordinary customers (B2C).

A heavy account is a customer with more cleaned sale lines than a threshold
over all history. A handful of such accounts can hold a large share of all
lines, so the split never partitions lines by customer: it counts lines per
customer (partial counts in each task keep hot customers cheap), writes the
short list of heavy ids, and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

B2B = "B2B"
B2C = "B2C"


def non_retail_customers(sales: DataFrame, line_threshold: int = 1000) -> DataFrame:
    """Customers with strictly more than ``line_threshold`` cleaned lines, and their count."""
    return (
        sales.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > line_threshold)
    )


def split_channels(sales: DataFrame, line_threshold: int = 1000) -> DataFrame:
    """Tag every cleaned line ``B2B`` (heavy account) or ``B2C``; rows are kept as they are.

    The heavy-account table has at most one row per ``line_threshold`` lines.
    It is written before the join, so Spark knows its size when it plans: it
    broadcasts the list and leaves the lines where they are, and shuffles only
    when the list exceeds the broadcast threshold. ``sales`` is read twice, so
    callers pass lines that are already written.
    """
    heavy = write_intermediate(
        non_retail_customers(sales, line_threshold).select("customer_id", F.lit(True).alias("_heavy")),
        "heavy-accounts",
    )
    tagged = sales.join(heavy, "customer_id", "left")
    return tagged.select(
        F.when(F.col("_heavy"), F.lit(B2B)).otherwise(F.lit(B2C)).alias("channel"),
        "id",
        "customer_id",
        "is_promo",
        "price",
        "product_id",
        "quantity",
        "staff_id",
        "store_id",
        "time",
    )
