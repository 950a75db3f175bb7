"""Company-wide comparisons built on finished summaries, and the order of the range's roll-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import MONEY
from tillroll.functions.subquery import one_row
from tillroll.operators.ordering import sequence_rows


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast(T.DoubleType()) / whole.cast(T.DoubleType()))


def store_profit_share(margins: DataFrame) -> DataFrame:
    """Each store's share of the whole company's revenue and profit.

    ``margins`` has revenue and profit per channel and store. A share is null
    when the company's sum is zero; a store that made a loss has a share of the
    opposite sign to the company's profit.
    """
    stores = margins.groupBy("store_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("profit").cast(MONEY).alias("profit")
    )
    company = one_row(margins.agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    return stores.select(
        "store_id", "revenue", "profit",
        _share(F.col("revenue"), company["revenue"]).alias("revenue_share"),
        _share(F.col("profit"), company["profit"]).alias("profit_share"),
    )


def staff_quarter_comparison(staff: DataFrame, base: str = "2021Q1") -> DataFrame:
    """Revenue and average revenue per employee of each quarter against the ``base`` quarter.

    ``staff`` has one row per quarter and employee with revenue. Ratios are
    null when the base quarter has no revenue.
    """
    quarters = staff.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("staff"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    quarters = quarters.withColumn("mean_revenue", F.col("revenue").cast(T.DoubleType()) / F.col("staff"))
    of_base = F.col("quarter") == base
    first = one_row(quarters.agg(
        F.max(F.when(of_base, F.col("revenue"))).alias("revenue"),
        F.max(F.when(of_base, F.col("mean_revenue"))).alias("mean_revenue"),
    ))
    return quarters.select(
        "*", _share(F.col("revenue"), first["revenue"]).alias("revenue_ratio"),
        _share(F.col("mean_revenue"), first["mean_revenue"]).alias("mean_ratio"),
    )


def first_sale_order(sales: DataFrame) -> DataFrame:
    """Products numbered 1 to N in the order of their first sale, ties by product id."""
    first = sales.groupBy("product_id").agg(F.min("time").alias("first_sold"))
    return sequence_rows(first, ["first_sold", "product_id"], name="position").select(
        "position", "product_id", "first_sold"
    )
