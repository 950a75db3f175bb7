"""Distinct buyers of any stores and months, told from small monthly summaries.

Distinct counts cannot be added up: who buys in two months or stores is one
buyer. A theta sketch keeps a fixed number of hashed buyers, and sketches can
be united and intersected long after the sale lines are archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 hashes a sketch, at most 128 KB: exact up to as many buyers, and within 1 % in two of three cases beyond.
PRECISION = 14


def monthly_buyers(sales: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One summary of the buyers of each store and month."""
    month = F.trunc(F.to_date("time"), "month").alias("month")
    return sales.groupBy("store_id", month).agg(F.theta_sketch_agg("customer_id", precision).alias("buyers"))


def shared_buyers(monthly: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Buyers that each two stores had in either and in both, per quarter, from monthly summaries.

    Pairs are formed of stores, never of buyers.
    """
    quarterly = monthly.groupBy("store_id", F.trunc("month", "quarter").alias("quarter")).agg(
        F.theta_union_agg("buyers", precision).alias("buyers")
    )
    other = quarterly.toDF("other_store_id", "quarter", "others")
    return quarterly.join(other, "quarter").where(F.col("store_id") < F.col("other_store_id")).select(
        "quarter", "store_id", "other_store_id",
        F.theta_sketch_estimate(F.theta_union("buyers", "others", precision)).alias("buyers_either"),
        F.theta_sketch_estimate(F.theta_intersection("buyers", "others")).alias("buyers_both"),
    )
