"""Rebuilding orders from sale lines.

An order (receipt) is a distinct (time, transaction id, store, staff,
customer) within a channel. Transaction ids are small numbers that tills
reuse, so they are replaced by order numbers 1..N per channel in time order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

ORDER_KEY = ["time", "id", "store_id", "staff_id", "customer_id"]

LINE_COLUMNS = [
    "channel",
    "id",
    "customer_id",
    "is_promo",
    "price",
    "product_id",
    "quantity",
    "staff_id",
    "store_id",
    "time",
]


def number_orders(lines: DataFrame) -> DataFrame:
    """One row per order: its key with the order number 1..N per channel as ``id``, and its lines as ``lines``.

    Orders are numbered by time, then transaction id, store, staff and
    customer, so simultaneous orders get a reproducible number. Lines are
    range-partitioned on that key, which keeps the lines of an order together
    and leaves each partition with one slice of the order. There each order
    becomes one row that holds its lines, so that numbering rows numbers orders.
    These rows are written once; the number of orders in the slices before, a
    table as long as there are partitions, is added when they are read.
    """
    key = ["channel", *ORDER_KEY]
    held = [c for c in LINE_COLUMNS if c not in key]
    orders = write_intermediate(
        lines.repartitionByRange(*key)
        .groupBy(*key).agg(F.collect_list(F.struct(*held)).alias("lines"))
        .sortWithinPartitions(*key)
        .withColumns({"_row": F.monotonically_increasing_id(), "_part": F.spark_partition_id()}),
        "orders",
    )
    earlier = Window.partitionBy("channel").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        orders.groupBy("_part", "channel").agg(F.count(F.lit(1)).alias("_orders"), F.min("_row").alias("_first"))
        .select("_part", "channel", (F.coalesce(F.sum("_orders").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    )
    return (
        orders.join(F.broadcast(offsets), ["_part", "channel"])
        .withColumn("id", F.col("_row") + F.col("_shift"))
        .select(*key, "lines")
    )


def lines_of(orders: DataFrame) -> DataFrame:
    """The lines of numbered orders, each with the number of its order as ``id``."""
    return orders.select("channel", *ORDER_KEY, F.inline("lines")).select(*LINE_COLUMNS)


def assign_order_ids(lines: DataFrame) -> DataFrame:
    """Replace transaction ids with order numbers 1..N per channel, as ``number_orders`` gives them."""
    return lines_of(number_orders(lines))


def held_sum(value: Callable[[Column], Column], kind: str) -> Column:
    """Sum of ``value`` over the lines that an order holds; cleaned lines have no nulls."""
    return F.aggregate("lines", F.lit(0).cast(kind), lambda total, line: (total + value(line)).cast(kind))
