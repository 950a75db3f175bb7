"""Data behind the dashboard's charts, computed in Spark.

Drawing is left to the front end; these operators produce the numbers a
chart shows (shares, histogram bins, quartiles, kernel densities) from the
B2C summary tables. Totals used as denominators are one-row aggregates that
are broadcast, so no operator gathers the data in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import MONEY
from tillroll.functions.subquery import one_row
from tillroll.operators.quantiles import box_stats, exact_quantiles

PERIODS = ["1m", "3m", "6m", "ytd", "1y", "all"]
PERIOD_MONTHS = {"1m": 1, "3m": 3, "6m": 6, "1y": 12}


def _share(part: str, whole: Column) -> Column:
    return F.try_divide(F.col(part).cast(T.DoubleType()), whole.cast(T.DoubleType()))


def melt(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = (), name: str = "measure") -> DataFrame:
    """Long form (keys, ``name``, v) of several numeric columns, values as double."""
    pairs = [
        F.struct(F.lit(m).alias("_m"), F.col(m).cast(T.DoubleType()).alias("_v")) for m in measures
    ]
    return df.select(*keys, F.explode(F.array(*pairs)).alias("_x")).select(
        *keys, F.col("_x._m").alias(name), F.col("_x._v").alias("v")
    )


def store_share(store_totals: DataFrame) -> DataFrame:
    """Each store's share of buyers and of revenue (null when the total is 0)."""
    sums = one_row(store_totals.agg(F.sum("customers").alias("c"), F.sum("total").alias("t")))
    return store_totals.select(
        "store_id",
        "address",
        "customers",
        "total",
        _share("customers", sums["c"]).alias("customer_share"),
        _share("total", sums["t"]).alias("revenue_share"),
    )


def store_centroid(store_totals: DataFrame) -> DataFrame:
    """Unweighted mean latitude and longitude of the selling stores."""
    return store_totals.agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def store_markers(store_totals: DataFrame) -> DataFrame:
    """Position and label ``address (N customers, T$ in sales)`` per store."""
    label = F.concat(
        F.col("address"),
        F.lit(" ("),
        F.col("customers").cast("string"),
        F.lit(" customers, "),
        F.col("total").cast(MONEY).cast("string"),
        F.lit("$ in sales)"),
    )
    return store_totals.select("store_id", "latitude", "longitude", label.alias("label"))


def sales_trend(daily: DataFrame, monthly: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Daily and monthly rows kept for each look-back period, ending at the latest date.

    A period of k months keeps dates on or after the latest date minus k
    calendar months (day clamped to month end); ``ytd`` keeps the latest
    date's year; ``all`` keeps everything.
    """
    series = daily.select(F.lit("day").alias("grain"), "date", "quantity", "total").unionByName(
        monthly.select(F.lit("month").alias("grain"), F.col("month").alias("date"), "quantity", "total")
    )
    latest = series.groupBy("grain").agg(F.max("date").alias("_d"))
    starts = []
    for p in periods:
        if p == "all":
            start = F.lit(None).cast(T.DateType())
        elif p == "ytd":
            start = F.trunc("_d", "year")
        else:
            start = F.add_months("_d", -PERIOD_MONTHS[p])
        starts.append(F.struct(F.lit(p).alias("period"), start.alias("_start")))
    windows = latest.select("grain", F.explode(F.array(*starts)).alias("_p")).select(
        "grain", "_p.period", "_p._start"
    )
    # At most two grains times six periods: a tiny broadcast side.
    kept = series.join(F.broadcast(windows), "grain").where(
        F.col("_start").isNull() | (F.col("date") >= F.col("_start"))
    )
    return kept.select("grain", "period", "date", "quantity", "total")


def _bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(bins)
    guess = F.least(F.lit(bins), F.floor((v - lo) / width).cast(T.IntegerType()) + 1)
    # Keep the bin consistent with its printed edges despite rounding.
    lower = lo + (guess - 1) * width
    upper = lo + guess * width
    fixed = (
        F.when(v < lower, guess - 1)
        .when((v >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return F.when(hi == lo, F.lit(1)).otherwise(fixed)


def histogram(
    long: DataFrame, bins: int = 50, group_by: Sequence[str] = ("measure",), count_name: str = "count"
) -> DataFrame:
    """Equal-width histogram per group of a long table (groups, v).

    ``bins`` bins span each group's minimum to maximum; the maximum goes to
    the last bin and a constant group has everything in bin 1 (width 0).
    The per-group ranges (one row per measure) are broadcast; counting is a
    plain aggregation with map-side partial counts.
    """
    if not 1 <= bins <= 1000:
        raise ValueError("bins must be between 1 and 1000")
    groups = list(group_by)
    vals = long.where(F.col("v").isNotNull())
    ranges = vals.groupBy(*groups).agg(F.min("v").alias("_a"), F.max("v").alias("_b"))
    binned = vals.join(F.broadcast(ranges), groups).withColumn(
        "bin", _bin_of(F.col("v"), F.col("_a"), F.col("_b"), bins)
    )
    counted = binned.groupBy(*groups, "bin", "_a", "_b").agg(F.count(F.lit(1)).alias(count_name))
    width = (F.col("_b") - F.col("_a")) / F.lit(bins)
    return counted.select(
        *groups,
        F.col("bin").cast(T.IntegerType()).alias("bin"),
        (F.col("_a") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_a") + F.col("bin") * width).alias("upper"),
        count_name,
    )


def customer_histogram(customer_totals: DataFrame, bins: int = 50) -> DataFrame:
    """Customers per bin of quantity bought, revenue and age."""
    return histogram(melt(customer_totals, ["quantity", "total", "age"]), bins, count_name="customers")


def product_histogram(product_totals: DataFrame, bins: int = 50) -> DataFrame:
    """Sold products per bin of quantity and revenue."""
    return histogram(melt(product_totals, ["quantity", "total"]), bins, count_name="products")


def totals_box_stats(customer_totals: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Box-plot statistics of customer and product measures shown beside the histograms."""
    long = (
        melt(customer_totals, ["quantity", "total", "age"])
        .withColumn("source", F.lit("customer"))
        .unionByName(melt(product_totals, ["quantity", "total"]).withColumn("source", F.lit("product")))
    )
    return box_stats(long, "v", ["source", "measure"])


def gender_share(customer_totals: DataFrame) -> DataFrame:
    """Buying customers per gender (null is its own value) and their share."""
    counts = customer_totals.groupBy("gender").agg(F.count(F.lit(1)).alias("customers"))
    whole = one_row(customer_totals.agg(F.count(F.lit(1)).alias("n")))["n"]
    return counts.select("gender", "customers", _share("customers", whole).alias("share"))


def sales_by_age_gender(customer_totals: DataFrame) -> DataFrame:
    """Revenue and buyers by age and gender."""
    return customer_totals.groupBy("age", "gender").agg(
        F.sum("total").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("customers")
    )


def age_gender_profile(customer_totals: DataFrame) -> DataFrame:
    """Buyers, mean, youngest and oldest age per gender."""
    return customer_totals.groupBy("gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("age").cast(T.DoubleType()).alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def age_density_by_gender(customer_totals: DataFrame) -> DataFrame:
    """Gaussian kernel density of age per gender on whole years from youngest to oldest.

    Bandwidth ``1.059 min(sd, IQR / 1.349) n^(-1/5)``, or 1 when that is 0 or
    null. Ages are first counted per (gender, age), so the density sums over
    distinct ages -- a set bounded by the age range, not by the number of
    customers.
    """
    aged = customer_totals.where(F.col("age").isNotNull())
    moments = aged.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("age").alias("sd"),
        F.min("age").alias("lo"),
        F.max("age").alias("hi"),
    )
    quart = exact_quantiles(aged, "age", [0.25, 0.75], ["q1", "q3"], ["gender"]).drop("n")
    params = moments.join(quart, "gender", "left")
    spread = F.when(
        F.col("sd").isNull() | F.col("q1").isNull(), F.lit(None).cast(T.DoubleType())
    ).otherwise(F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.349)))
    raw_h = F.lit(1.059) * spread * F.pow(F.col("n").cast(T.DoubleType()), F.lit(-0.2))
    params = params.withColumn(
        "h", F.when(raw_h.isNull() | (raw_h == 0), F.lit(1.0)).otherwise(raw_h)
    )
    grid = params.select(
        "gender", "n", "h", F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("age")
    )
    ages = aged.groupBy("gender", F.col("age").alias("a")).agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("age") - F.col("a")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    joined = grid.join(ages, "gender")
    return joined.groupBy("gender", "age", "n", "h").agg(F.sum(F.col("c") * kernel).alias("_s")).select(
        "gender",
        F.col("age").cast(T.IntegerType()).alias("age"),
        (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"),
    )


PRODUCT_DIMENSIONS = ["group", "category", "type", "is_tax_exempt"]


def product_mix(product_totals: DataFrame, dimensions: Sequence[str] = PRODUCT_DIMENSIONS) -> DataFrame:
    """Count and share of sold products per value of each dimension (rows, not sales)."""
    pairs = [
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions
    ]
    long = product_totals.select(F.explode(F.array(*pairs)).alias("_x")).select("_x.*")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("products"))
    whole = one_row(product_totals.agg(F.count(F.lit(1)).alias("n")))["n"]
    return counts.select("dimension", "value", "products", _share("products", whole).alias("share"))


def sales_by_group_category(product_totals: DataFrame) -> DataFrame:
    """Revenue and number of product rows per product group and category."""
    return product_totals.groupBy("group", "category").agg(
        F.sum("total").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("products")
    )


def sales_by_cost_bin(product_totals: DataFrame, bins: int = 50) -> DataFrame:
    """Revenue summed per unit-cost bin (edges shared by all groups) and product group."""
    if not 1 <= bins <= 1000:
        raise ValueError("bins must be between 1 and 1000")
    vals = product_totals.select(
        "group", "total", F.col("cost").cast(T.DoubleType()).alias("v")
    ).where(F.col("v").isNotNull())
    rng = one_row(vals.agg(F.min("v").alias("a"), F.max("v").alias("b")))
    binned = vals.withColumns({"_a": rng["a"], "_b": rng["b"]}).withColumn(
        "bin", _bin_of(F.col("v"), F.col("_a"), F.col("_b"), bins)
    )
    summed = binned.groupBy("bin", "group", "_a", "_b").agg(F.sum("total").cast(MONEY).alias("total"))
    width = (F.col("_b") - F.col("_a")) / F.lit(bins)
    return summed.select(
        F.col("bin").cast(T.IntegerType()).alias("bin"),
        "group",
        (F.col("_a") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_a") + F.col("bin") * width).alias("upper"),
        "total",
    )


def segment_share(segment_counts: DataFrame) -> DataFrame:
    """Each segment's share of customers."""
    whole = one_row(segment_counts.agg(F.sum("count").alias("n")))["n"]
    return segment_counts.select("segment", "count", _share("count", whole).alias("share"))


def rfm_points(segments: DataFrame) -> DataFrame:
    """Per-customer recency, frequency, monetary and segment for scatter plots."""
    return segments.select("customer_id", "recency", "frequency", "monetary", "segment")


def segment_box_stats(segments: DataFrame) -> DataFrame:
    """Box-plot statistics of recency, frequency and monetary value per segment."""
    long = melt(segments, ["recency", "frequency", "monetary"], keys=["segment"], name="metric")
    return box_stats(long, "v", ["segment", "metric"])
