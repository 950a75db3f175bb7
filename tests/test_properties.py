"""Properties that must hold on any input: checked on the small tables and on generated data."""

import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import summaries
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_channels_partition_the_cleaned_lines(spark, small):
    sales = jobs.clean_sales(spark, small)
    tagged = jobs.channels(spark, small)
    assert tagged.drop("channel").exceptAll(sales).isEmpty()
    assert sales.exceptAll(tagged.drop("channel")).isEmpty()
    assert {r[0] for r in tagged.select("channel").distinct().collect()} <= {"B2B", "B2C"}


def test_order_ids_run_one_to_n_in_time_order(spark, small):
    lines = jobs.order_ids(spark, small)
    orders = lines.groupBy("channel", "id").agg(F.min("time").alias("t"), F.max("time").alias("t2"),
                                                F.countDistinct("customer_id", "store_id", "staff_id").alias("k"))
    assert orders.where((F.col("t") != F.col("t2")) | (F.col("k") != 1)).isEmpty()
    stats = orders.groupBy("channel").agg(F.min("id"), F.max("id"), F.count(F.lit(1))).collect()
    for _, lo, hi, n in stats:
        assert lo == 1 and hi == n
    w = Window.partitionBy("channel").orderBy("id")
    back = orders.withColumn("prev", F.lag("t").over(w)).where(F.col("prev") > F.col("t"))
    assert back.isEmpty()


def test_day_and_month_totals_reconcile_with_orders(spark, small):
    recon = {(r["channel"], r["summary"]): (r["quantity"], r["total"])
             for r in jobs.channel_reconciliation(spark, small).collect()}
    for channel in {c for c, _ in recon}:
        assert recon[(channel, "order_by_date")] == recon[(channel, "total_by_order")]
        assert recon[(channel, "order_by_month")] == recon[(channel, "total_by_order")]


def test_monthly_rows_add_up_to_order_totals(spark, small):
    lines = jobs.order_ids(spark, small)
    orders = summaries.total_by_order(lines)
    monthly = summaries.order_by_month(summaries.order_by_date(orders))
    a = orders.groupBy("channel").agg(F.sum("total").alias("t")).orderBy("channel").collect()
    b = monthly.groupBy("channel").agg(F.sum("total").alias("t")).orderBy("channel").collect()
    assert [r["t"] for r in a] == [r["t"] for r in b]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5, max_value=30), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"]).first()
    want = np.quantile(np.array(values, dtype=float), [0.1, 0.25, 0.5, 0.9])
    assert [got["a"], got["b"], got["c"], got["d"]] == pytest.approx(list(want))
    assert got["n"] == len(values)
