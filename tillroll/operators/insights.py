"""Business questions answered from the numbered sale lines.

Store margins over the last six months, monthly cohort retention, staff
commission for the first quarters, export lateness, and approximate variants
of heavy aggregates for very large line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import MONEY, line_total, month_start, parse_us_date, round_money
from tillroll.functions.subquery import one_row
from tillroll.operators.charts import melt
from tillroll.operators.quantiles import approx_grid, value_near


def six_month_store_margin(lines: DataFrame, product: DataFrame, months: int = 6) -> DataFrame:
    """Revenue, cost, profit, margin and revenue share per (channel, store).

    The window ends at the latest line date over both channels and starts
    ``months`` calendar months earlier, both ends included. Only lines whose
    product is in the catalogue count; a product with several catalogue rows
    costs its smallest cost.
    """
    dated = lines.withColumn("_date", F.to_date("time"))
    end = one_row(dated.agg(F.max("_date").alias("d")))["d"]
    cost = product.groupBy(F.col("id").alias("product_id")).agg(F.min("cost").alias("_cost"))
    recent = dated.where((F.col("_date") >= F.add_months(end, -months)) & (F.col("_date") <= end))
    per_store = (
        recent.join(cost, "product_id")
        .groupBy("channel", "store_id")
        .agg(
            round_money(F.sum(line_total())).alias("revenue"),
            round_money(F.sum(F.col("quantity") * F.col("_cost"))).alias("cost"),
        )
        .withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))
    )
    channel_revenue = per_store.groupBy("channel").agg(F.sum("revenue").alias("_channel"))
    return per_store.join(F.broadcast(channel_revenue), "channel").select(
        "channel",
        "store_id",
        "revenue",
        "cost",
        "profit",
        F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double")).alias("margin"),
        F.try_divide(F.col("revenue").cast("double"), F.col("_channel").cast("double")).alias(
            "revenue_share"
        ),
    )


def monthly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month.

    Lines are reduced to distinct (customer, month) first, so a heavy buyer
    contributes at most one row per month before any join.
    """
    active = lines.select("customer_id", month_start("time").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    last = one_row(active.agg(F.max("month").alias("m")))["m"]
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    grid = sizes.select(
        "cohort",
        "customers",
        F.explode(F.sequence(F.col("cohort"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort",
        "month",
        F.months_between("month", "cohort").cast(T.IntegerType()).alias("months_since"),
        "customers",
        F.coalesce(F.col("active"), F.lit(0)).cast(T.LongType()).alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("customers")).cast(T.DoubleType()).alias(
            "retention"
        ),
    )


# First quarters reported for staff commission: label, first day, day after the end.
FIRST_QUARTERS = [("2021Q1", "2021-01-01", "2021-04-01"), ("2022Q1", "2022-01-01", "2022-04-01")]


def staff_q1_commission(lines: DataFrame, rate: float = 0.05, quarters=FIRST_QUARTERS) -> DataFrame:
    """Revenue, commission, share of the quarter and rank per staff member and quarter.

    The rank window is partitioned by quarter over one row per staff member,
    so its size is bounded by the staff list, not by the lines.
    """
    label = None
    for name, start, end in quarters:
        cond = (F.col("time") >= F.to_timestamp_ntz(F.lit(start + " 00:00:00"))) & (
            F.col("time") < F.to_timestamp_ntz(F.lit(end + " 00:00:00"))
        )
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    tagged = lines.withColumn("quarter", label).where(F.col("quarter").isNotNull())
    per_staff = tagged.groupBy("quarter", "staff_id").agg(
        round_money(F.sum(line_total())).alias("revenue")
    )
    by_quarter = Window.partitionBy("quarter")
    return per_staff.select(
        "quarter",
        "staff_id",
        "revenue",
        round_money(F.col("revenue") * F.lit(rate).cast(T.DecimalType(5, 4))).alias("commission"),
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(by_quarter)).alias("share"),
        F.rank().over(by_quarter.orderBy(F.col("revenue").desc())).cast(T.IntegerType()).alias("rank"),
    )


def late_export_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw lines per export file and sale year: how many came in a later year's file, how late."""
    sale_date = parse_us_date("transaction_date")
    # Calendar date of the export instant in UTC, independent of the session time zone.
    export_day = F.date_add(
        F.lit("1970-01-01").cast(T.DateType()),
        F.floor(F.unix_seconds("exported_at") / 86400).cast(T.IntegerType()),
    )
    dated = raw_lines.where(F.col("transaction_date").isNotNull()).select(
        "export_file",
        sale_date.alias("_sale"),
        F.regexp_extract("export_file", r"(\d{4})", 1).cast(T.IntegerType()).alias("_file_year"),
        export_day.alias("_export"),
    )
    return dated.groupBy("export_file", F.year("_sale").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.year("_sale") < F.col("_file_year")).alias("late"),
        F.max(F.datediff("_export", "_sale")).cast(T.IntegerType()).alias("max_delay_days"),
    )


def approx_store_buyers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Lines (exact) and distinct buyers (HyperLogLog sketch) per (channel, store).

    Sketches merge map-side, so no (store, customer) set is ever shuffled; at
    ``lg_config_k = 14`` the relative error is about 0.8% and small counts
    are exact.
    """
    return lines.groupBy("channel", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("buyers"),
    )


def approx_box_stats(customer_totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of customer quantity and revenue (values taken by the data)."""
    long = melt(customer_totals, ["quantity", "total"]).where(F.col("v").isNotNull())
    q = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), approx_grid("v", accuracy).alias("_q"))
    at = lambda p: value_near("_q", F.round((F.col("n") - 1) * F.lit(p)), "n")
    return q.select("measure", "n", at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))


def monthly_new_returning(lines: DataFrame) -> DataFrame:
    """Buyers and revenue per month, split into first-time and returning buyers.

    A buyer is ``new`` in the month of its earliest line and ``returning`` in
    every later month it buys in. Lines are reduced to (customer, month)
    totals before the first-month join, so a heavy buyer adds one row per
    month, not one per line.
    """
    per_month = lines.groupBy("customer_id", month_start("time").alias("month")).agg(
        F.sum(line_total()).alias("_revenue")
    )
    first = per_month.groupBy("customer_id").agg(F.min("month").alias("_first"))
    tagged = per_month.join(first, "customer_id").withColumn(
        "buyer", F.when(F.col("month") == F.col("_first"), F.lit("new")).otherwise(F.lit("returning"))
    )
    return tagged.groupBy("month", "buyer").agg(
        F.count(F.lit(1)).alias("customers"), round_money(F.sum("_revenue")).alias("revenue")
    )


def basket_stats(lines: DataFrame, by: list[str]) -> DataFrame:
    """Orders, lines, quantity, revenue and average basket per (channel, ``by``, month).

    Orders are grouped on the full order key, so no order numbering is
    needed; each order's total is rounded before summing, as receipts are.
    ``by`` holds columns of the order key (store, staff or customer), so each
    order falls in exactly one group.
    """
    from tillroll.operators.orders import ORDER_KEY

    orders = lines.groupBy("channel", *ORDER_KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_quantity"),
        round_money(F.sum(line_total())).alias("_total"),
    )
    grouped = orders.groupBy("channel", *by, month_start("time").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_quantity").alias("quantity"),
        round_money(F.sum("_total")).alias("revenue"),
    )
    return grouped.select(
        "channel",
        *by,
        "month",
        "orders",
        "lines",
        "quantity",
        "revenue",
        F.round(F.col("revenue").cast("double") / F.col("orders"), 6).alias("avg_basket"),
        F.round(F.col("lines") / F.col("orders"), 6).alias("avg_lines"),
    )


def store_basket_stats(lines: DataFrame) -> DataFrame:
    """Orders, lines, quantity, revenue and average basket per (channel, store, month)."""
    return basket_stats(lines, ["store_id"])


def staff_basket_stats(lines: DataFrame) -> DataFrame:
    """Orders, lines, quantity, revenue and average basket per (channel, staff member, month)."""
    return basket_stats(lines, ["staff_id"])
