"""What products sell below, at and above their regular price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_total, month_start, round_money


def with_regular_price(lines: DataFrame) -> DataFrame:
    """Sale lines, counted where equal in all that matters here, with the regular price before them.

    A line's regular price is the store's latest price of the product without a
    promotion, from a strictly earlier time; of several at that time the
    highest; null if there was none. Returns product_id, store_id, time, price,
    lines, quantity and regular_price.

    Each store's months of a product are searched side by side: what was the
    regular price when a month began is found from one row a month. A month has
    no more rows than seconds and prices, so the best-selling product is no
    larger a task than that.
    """
    keys = ["product_id", "store_id"]
    sold = (
        lines.groupBy(*keys, "time", "price")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.bool_or(~F.col("is_promo")).alias("_regular"))
        .withColumn("_month", month_start(F.to_date("time")))
    )
    regular = F.when(F.col("_regular"), F.col("price"))
    latest = F.max(F.when(F.col("_regular"), F.struct("time", "price")))["price"]
    months = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        sold.groupBy(*keys, "_month").agg(latest.alias("_latest"))
        .select(*keys, "_month", F.last("_latest", ignorenulls=True).over(months).alias("_opening"))
    )
    # The highest regular price of each time is known to later lines only, so all lines of one time share a frame.
    times = Window.partitionBy(*keys, "_month").orderBy("time")
    at_time = sold.groupBy(*keys, "_month", "time").agg(
        F.max(regular).alias("_highest"), F.collect_list(F.struct("price", "lines", "quantity")).alias("_sold")
    )
    earlier = F.last("_highest", ignorenulls=True).over(times.rowsBetween(Window.unboundedPreceding, -1))
    return (
        at_time.withColumn("_earlier", earlier).join(opening, [*keys, "_month"])
        .select(*keys, "time", F.coalesce("_earlier", "_opening").alias("regular_price"), F.inline("_sold"))
    )


def price_changes(lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per product below, at, above and without a regular price.

    Also gives ``regular_total``, the revenue at regular prices.
    """
    price, regular = F.col("price"), F.col("regular_price")
    change = F.when(regular.isNull(), "none").when(price < regular, "lower").when(price > regular, "higher").otherwise("same")
    return with_regular_price(lines).groupBy("product_id", change.alias("change")).agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"),
        round_money(F.sum(line_total())).alias("total"),
        round_money(F.sum(line_total("quantity", "regular_price"))).alias("regular_total"),
    )
