"""Company comparisons, roll-out order and scale fixes against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import line, lines_df
from tillroll.operators import comparisons, insights, profiling, quantiles, rfm
from tillroll.operators.channels import split_channels
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.summaries import total_by_store
from tillroll.plans import jobs
from tillroll.session import write_intermediate


def test_profit_share_sums_channels_and_keeps_the_sign_of_a_loss(spark):
    rows = [("B2C", 1, "60.00", "30.00"), ("B2B", 1, "20.00", "10.00"), ("B2C", 2, "20.00", "-20.00")]
    margins = spark.createDataFrame(
        [(c, s, Decimal(r), Decimal(p)) for c, s, r, p in rows],
        "channel string, store_id long, revenue decimal(18,2), profit decimal(18,2)",
    )
    found = {r["store_id"]: tuple(r)[1:] for r in comparisons.store_profit_share(margins).collect()}
    assert found == {1: (Decimal(80), Decimal(40), 0.8, 2.0), 2: (Decimal(20), Decimal(-20), 0.2, -1.0)}
    level = comparisons.store_profit_share(margins.withColumn("profit", F.col("profit") * 0))
    assert {r["profit_share"] for r in level.collect()} == {None}


def test_quarters_are_compared_with_the_first(spark):
    staff = spark.createDataFrame(
        [("2021Q1", 1, Decimal(100)), ("2021Q1", 2, Decimal(300)), ("2022Q1", 1, Decimal(600))],
        "quarter string, staff_id long, revenue decimal(18,2)",
    )
    found = {r["quarter"]: tuple(r)[1:] for r in comparisons.staff_quarter_comparison(staff).collect()}
    assert found == {"2021Q1": (2, Decimal(400), 200.0, 1.0, 1.0), "2022Q1": (1, Decimal(600), 600.0, 1.5, 3.0)}
    alone = comparisons.staff_quarter_comparison(staff.where("quarter = '2022Q1'")).first()
    assert alone["revenue_ratio"] is None and alone["mean_ratio"] is None


def test_products_in_order_of_first_sale(spark):
    day = lambda d: dt.datetime(2021, 1, d)
    sales = spark.createDataFrame(
        [(7, day(3)), (7, day(1)), (2, day(2)), (9, day(2)), (2, day(2)), (1, day(9))], "product_id long, time timestamp_ntz"
    )
    found = comparisons.first_sale_order(sales).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, 7, day(1)), (2, 2, day(2)), (3, 9, day(2)), (4, 1, day(9))]


def test_quantiles_near_the_maximum_are_exact(spark):
    found = quantiles.exact_quantiles(spark.range(200_001), "id", [0.99999, 1 / 3], ["high", "third"]).first()
    assert found["high"] == pytest.approx(199_998) and found["third"] == pytest.approx(200_000 / 3)


@pytest.mark.parametrize("n", [49, 52, 53, 54, 77, 98, 120])
def test_approximate_edges_lie_within_one_hundredth(spark, n):
    grid = spark.range(n).agg(F.count("id").alias("n"), quantiles.approx_grid("id", 10_000).alias("g"))
    for j in range(1, 5):
        position = j * (n - 1) // 5
        found = grid.select(quantiles.value_near("g", F.lit(position), "n")).first()[0]
        assert abs(found - position) <= 0.01 * n
    totals = spark.range(n).select(F.col("id").alias("quantity"), F.col("id").cast("decimal(18,2)").alias("total"))
    for row in insights.approx_box_stats(totals).collect():
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert abs(row[name] - p * (n - 1)) <= 0.01 * n + 1e-9


def test_distinct_instants_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 5:30 and 6:30 UTC are both 1:30 in New York on that day.
        times = spark.range(2).select(F.timestamp_seconds(F.lit(1636263000) + F.col("id") * 3600).alias("at"))
        assert profiling.distinct_counts(times).first()["distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_segments_of_all_scores(spark):
    expected = {
        "hibernating": "11 12 21 22", "at_Risk": "13 14 23 24", "cant_loose": "15 25", "about_to_sleep": "31 32",
        "need_attention": "33", "loyal_customers": "34 35 44 45", "promising": "41", "new_customers": "51",
        "potential_loyalists": "42 43 52 53", "champions": "54 55",
    }
    scores = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "R int, F int")
    found = {r["RFM"]: r["segment"] for r in rfm.rfm_segments(scores).collect()}
    assert found == {code: label for label, codes in expected.items() for code in codes.split()}


def test_lines_are_not_shuffled_by_customer(spark):
    """A walk-in account holds a third of all lines; the finished plan never gathers them."""
    raw = [line(tid=i, customer=101 if i % 3 == 0 else i % 50, store=i % 4) for i in range(3000)]
    sales = write_intermediate(clean_sales(lines_df(spark, raw)), "test-sales")
    tagged = split_channels(sales, 900)
    stores = spark.createDataFrame([], "id long, address string, longitude double, latitude double, type string, square_feet long, manager long, neighborhood string")
    assert tagged.groupBy("channel").count().collect()
    daily = tagged.groupBy("channel", F.to_date("time")).agg(F.sum("quantity"))
    daily.collect()
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(customer_id" not in plan
    assert {r["channel"]: r["count"] for r in tagged.groupBy("channel").count().collect()} == {"B2B": 1000, "B2C": 2000}
