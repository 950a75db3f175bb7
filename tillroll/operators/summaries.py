"""Sales summaries per channel: by order, day, month, product, customer and store.

Each summary aggregates before it joins a dimension, so the join sees one row
per key instead of one per line. Coarse totals are built from finer ones
(order -> day -> month) with a rounding step at each level, as the reports
are defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import calendar_date, line_total, month_start, round_money
from tillroll.functions.subquery import one_row
from tillroll.operators.channels import B2B, B2C
from tillroll.operators.orders import ORDER_KEY, held_sum


def _sales_measures() -> list:
    return [
        F.sum("quantity").alias("quantity"),
        round_money(F.sum(line_total())).alias("total"),
    ]


def held_measures() -> list:
    """Quantity and rounded revenue of an order that holds its lines."""
    return [
        held_sum(lambda line: line["quantity"], "long").alias("quantity"),
        round_money(held_sum(lambda line: line_total(line["quantity"], line["price"]), "decimal(38,4)")).alias("total"),
    ]


def total_by_order(lines: DataFrame) -> DataFrame:
    """Quantity and rounded revenue of each numbered order, with its time.

    Takes numbered lines, or the orders of ``number_orders``, which are totalled where they lie.
    """
    if "lines" in lines.columns:
        return lines.select("channel", "id", *held_measures(), "time")
    return (
        lines.groupBy("channel", "id")
        .agg(*_sales_measures(), F.min("time").alias("time"))
        .select("channel", "id", "quantity", "total", "time")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Quantity and rounded revenue of each order, grouped by the full order key.

    Works on numbered or unnumbered lines alike: an order is a distinct
    (time, transaction id, store, staff, customer) within a channel, and an
    order number is only a relabelling of that key. Reports that never show
    order numbers (days, months, RFM) use this and skip the numbering.
    """
    return lines.groupBy("channel", *ORDER_KEY).agg(*_sales_measures())


def order_by_date(orders: DataFrame) -> DataFrame:
    """Daily quantity and revenue from order totals; days without orders have no row."""
    return orders.groupBy("channel", calendar_date("time").alias("date")).agg(
        F.sum("quantity").alias("quantity"), round_money(F.sum("total")).alias("total")
    )


def order_by_month(daily: DataFrame) -> DataFrame:
    """Monthly quantity and revenue from daily totals (month = its first day)."""
    return daily.groupBy("channel", month_start("date").alias("month")).agg(
        F.sum("quantity").alias("quantity"), round_money(F.sum("total")).alias("total")
    )


def total_by_product(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity and revenue per sold product, with catalogue attributes.

    Revenue uses the price charged on each line, not the list price. Products
    missing from the catalogue drop out; an id with k catalogue rows gives k rows.
    """
    return with_catalogue(lines.groupBy("channel", "product_id").agg(*_sales_measures()), product)


def with_catalogue(sold: DataFrame, product: DataFrame) -> DataFrame:
    """Totals per channel and ``product_id`` with the product's catalogue attributes."""
    dim = product.select(
        F.col("id").alias("product_id"),
        "group",
        "category",
        "type",
        "name",
        "unit",
        "cost",
        "wholesale",
        "retail",
        "is_tax_exempt",
    )
    return sold.join(dim, "product_id").select(
        "channel",
        "product_id",
        "quantity",
        "total",
        "group",
        "category",
        "type",
        "name",
        "unit",
        "cost",
        "wholesale",
        "retail",
        "is_tax_exempt",
    )


def total_by_customer(lines: DataFrame, customer: DataFrame) -> DataFrame:
    """Quantity and revenue per buying customer, with demographics.

    Aggregating first keeps a heavy account to one row before the join, so it
    never skews the join partitions.
    """
    return with_demographics(lines.groupBy("channel", "customer_id").agg(*_sales_measures()), customer)


def with_demographics(bought: DataFrame, customer: DataFrame) -> DataFrame:
    """Totals per channel and ``customer_id`` with what is known of the customer."""
    dim = customer.select(F.col("id").alias("customer_id"), "store", "gender", "since", "age")
    return bought.join(dim, "customer_id").select(
        "channel", "customer_id", "quantity", "total", "store", "gender", "since", "age"
    )


def total_by_store(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct buyers per selling store, with store attributes.

    Distinct buyers are counted by first reducing lines to distinct
    (channel, store, customer) with map-side combining, then counting.
    """
    measures = lines.groupBy("channel", "store_id").agg(
        *_sales_measures(), F.count_distinct("customer_id").alias("customers")
    )
    return with_store_attributes(measures, store)


def with_store_attributes(measures: DataFrame, store: DataFrame) -> DataFrame:
    """Totals and buyers per channel and ``store_id`` with the store's attributes."""
    dim = store.select(
        F.col("id").alias("store_id"),
        "type",
        "square_feet",
        "address",
        "longitude",
        "latitude",
        "manager",
    )
    return measures.join(dim, "store_id").select(
        "channel",
        "store_id",
        "quantity",
        "total",
        "customers",
        "type",
        "square_feet",
        "address",
        "longitude",
        "latitude",
        "manager",
    )


def customer_per_store(customer: DataFrame, store: DataFrame) -> DataFrame:
    """Registered customers per home store, with the store's address and location."""
    counts = customer.groupBy("store").agg(F.count(F.lit(1)).alias("count"))
    dim = store.select(F.col("id").alias("store"), "address", "latitude", "longitude")
    return counts.join(dim, "store").select("store", "address", "latitude", "longitude", "count")


def non_retail_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per heavy (B2B) account.

    Orders are counted on the full order key, so numbered and unnumbered
    lines give the same counts.
    """
    return (
        lines.where(F.col("channel") == B2B)
        .select(*ORDER_KEY)
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def price_list_gap(product_totals: DataFrame) -> DataFrame:
    """Revenue at prices charged against revenue at current list price, per product."""
    return product_totals.select(
        "channel",
        "product_id",
        "quantity",
        "total",
        round_money(F.col("quantity") * F.col("retail")).alias("list_total"),
    ).withColumn("gap", (F.col("total") - F.col("list_total")).cast(T.DecimalType(18, 2)))


def unsold_products(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Catalogue rows that no line of a channel sold, for every channel with lines.

    Sold (channel, product) pairs are reduced once; each channel's unsold rows
    are an anti-join of the catalogue against them, kept only when the
    channel has lines at all (a flag read as a scalar subquery).
    """
    sold = lines.select("channel", F.col("product_id").alias("id")).distinct()
    flags = one_row(
        sold.agg(*[F.max(F.when(F.col("channel") == ch, F.lit(True))).alias(ch) for ch in (B2B, B2C)])
    )
    parts = [
        product.join(sold.where(F.col("channel") == ch).select("id"), "id", "left_anti")
        .where(F.coalesce(flags[ch], F.lit(False)))
        .select(F.lit(ch).alias("channel"), "id", "group", "category", "name")
        for ch in (B2B, B2C)
    ]
    return parts[0].unionByName(parts[1])


def customers_without_purchase(customer: DataFrame, sales: DataFrame) -> DataFrame:
    """Registered customer ids with no cleaned sale line, with their earliest ``since``."""
    buyers = sales.select(F.col("customer_id").alias("id")).distinct()
    return (
        customer.join(buyers, "id", "left_anti")
        .groupBy("id")
        .agg(F.min("since").alias("since"))
    )


def channel_reconciliation(summaries: dict[str, DataFrame], channels: DataFrame) -> DataFrame:
    """Quantity and revenue totals of each summary per channel, to check they agree.

    ``summaries`` maps a summary name to its table; ``channels`` lists the
    channels that have lines. A summary with no row for a channel reports 0.
    """
    parts = []
    for name, df in summaries.items():
        totals = df.groupBy("channel").agg(
            F.sum("quantity").alias("quantity"), F.sum("total").alias("total")
        )
        parts.append(
            channels.join(totals, "channel", "left").select(
                "channel",
                F.lit(name).alias("summary"),
                F.coalesce(F.col("quantity"), F.lit(0)).cast(T.LongType()).alias("quantity"),
                F.coalesce(F.col("total"), F.lit(0)).cast(T.DecimalType(18, 2)).alias("total"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
