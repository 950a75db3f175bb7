"""Reports on a few made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.rows import customer, customers_df, line, lines_df, product, products_df, rows, store, stores_df
from tillroll.operators import charts, cleaning, profiling, summaries
from tillroll.operators.channels import split_channels


@pytest.fixture(scope="module")
def lines(spark):
    """Customer 1 has three lines and is a heavy account above two; customer 2 has two, customer 3 one."""
    sales = cleaning.clean_sales(lines_df(spark, [
        line(tid=1, customer=1, product=1, qty=2, price="1.255"), line(tid=1, customer=1, product=2, price="3.00"),
        line(tid=2, customer=1, product=1, price="1.00"),
        line(tid=3, customer=2, product=1, qty=3, price="2.00"), line(tid=4, customer=2, product=9, price="5.00", store=2),
        line(tid=5, customer=3, product=2, price="0.50", store=2),
    ]))
    return split_channels(sales, 2)


def test_totals_by_product_keep_both_catalogue_rows_of_an_id(spark, lines):
    catalogue = cleaning.clean_product(products_df(spark, [product(1, promo="N"), product(1, promo="Y"), product(2)]))
    assert rows(summaries.total_by_product(lines, catalogue), "channel", "product_id", "quantity", "total") == sorted([
        ("B2B", 1, 3, D("3.51")), ("B2B", 1, 3, D("3.51")), ("B2B", 2, 1, D("3.00")),
        ("B2C", 1, 3, D("6.00")), ("B2C", 1, 3, D("6.00")), ("B2C", 2, 1, D("0.50")),
    ], key=str)


def test_totals_by_customer_and_store(spark, lines):
    people = cleaning.clean_customer(customers_df(spark, [customer(1), customer(2, store=2, gender="M")]), 2022)
    shops = cleaning.clean_store(stores_df(spark, [store(1), store(2), store(3)]))
    assert rows(summaries.total_by_customer(lines, people), "channel", "customer_id", "quantity", "total", "gender", "age") == [
        ("B2B", 1, 4, D("6.51"), "F", 32), ("B2C", 2, 4, D("11.00"), "M", 32),
    ]
    assert rows(summaries.total_by_store(lines, shops), "channel", "store_id", "quantity", "total", "customers") == [
        ("B2B", 1, 4, D("6.51"), 1), ("B2C", 1, 3, D("6.00"), 1), ("B2C", 2, 2, D("5.50"), 2),
    ]
    assert rows(summaries.customer_per_store(people, shops), "store", "count") == [(1, 1), (2, 1)]
    assert rows(summaries.non_retail_orders(lines), "customer_id", "count") == [(1, 2)]


def test_store_charts(spark):
    totals = spark.createDataFrame(
        [(1, "A St", 10.0, 20.0, 3, D("75.00")), (2, "B St", 20.0, -40.0, 1, D("25.00"))],
        "store_id long, address string, latitude double, longitude double, customers long, total decimal(18,2)",
    )
    assert rows(charts.store_share(totals), "store_id", "customer_share", "revenue_share") == [(1, 0.75, 0.75), (2, 0.25, 0.25)]
    assert rows(charts.store_centroid(totals)) == [(15.0, -10.0)]
    assert rows(charts.store_markers(totals), "label") == [("A St (3 customers, 75.00$ in sales)",), ("B St (1 customers, 25.00$ in sales)",)]


def test_look_back_from_a_month_end_starts_at_the_shorter_month_end(spark):
    days = [dt.date(2022, 3, 31), dt.date(2022, 2, 28), dt.date(2022, 2, 27), dt.date(2021, 12, 31)]
    daily = spark.createDataFrame([(d, 1, D("1.00")) for d in days], "date date, quantity long, total decimal(18,2)")
    monthly = daily.where("false").withColumnRenamed("date", "month")
    found = rows(charts.sales_trend(daily, monthly), "period", "date")
    kept = {p: sorted((d for q, d in found if q == p), reverse=True) for p, _ in found}
    one_month = next(p for p, months in charts.PERIOD_MONTHS.items() if months == 1)
    assert kept[one_month] == days[:2] and kept["ytd"] == days[:3] and kept["all"] == days


def test_histogram_puts_the_maximum_in_the_last_bin_and_a_constant_in_the_first(spark):
    people = spark.createDataFrame([(0, D("5.00"), None), (4, D("5.00"), 30), (5, D("5.00"), 40), (10, D("5.00"), 50)],
                                   "quantity long, total decimal(18,2), age int")
    assert rows(charts.customer_histogram(people, 2), "measure", "bin", "lower", "upper", "customers") == [
        ("age", 1, 30.0, 40.0, 1), ("age", 2, 40.0, 50.0, 2),
        ("quantity", 1, 0.0, 5.0, 2), ("quantity", 2, 5.0, 10.0, 2), ("total", 1, 5.0, 5.0, 4),
    ]
    assert rows(charts.product_histogram(people, 1), "measure", "products") == [("quantity", 4), ("total", 4)]


def test_customer_charts_keep_unknown_gender_and_age(spark):
    people = spark.createDataFrame(
        [("F", 20, D("1.00")), ("F", 20, D("2.00")), ("F", 40, D("4.00")), (None, None, D("8.00"))],
        "gender string, age int, total decimal(18,2)",
    )
    assert rows(charts.gender_share(people)) == sorted([("F", 3, 0.75), (None, 1, 0.25)], key=str)
    assert rows(charts.sales_by_age_gender(people), "age", "gender", "total", "customers") == sorted(
        [(20, "F", D("3.00"), 2), (40, "F", D("4.00"), 1), (None, None, D("8.00"), 1)], key=str)
    assert rows(charts.age_gender_profile(people)) == sorted([("F", 3, 80 / 3, 20, 40), (None, 1, None, None, None)], key=str)


def test_density_of_one_age_is_a_normal_curve_of_width_one(spark):
    people = spark.createDataFrame([("F", 30), ("F", 30), ("M", None)], "gender string, age int")
    ((gender, age, density),) = rows(charts.age_density_by_gender(people))
    assert (gender, age) == ("F", 30) and density == pytest.approx(0.3989422804)


def test_product_charts(spark):
    sold = spark.createDataFrame(
        [("Hot", "Tea", 1.0, D("1.00")), ("Hot", "Tea", 2.0, D("2.00")), ("Cold", "Ice", 3.0, D("4.00")), ("Cold", None, None, D("8.00"))],
        "group string, category string, cost double, total decimal(18,2)",
    )
    assert rows(charts.product_mix(sold, ["category"])) == sorted(
        [("category", "Tea", 2, 0.5), ("category", "Ice", 1, 0.25), ("category", None, 1, 0.25)], key=str)
    assert rows(charts.sales_by_group_category(sold)) == sorted(
        [("Hot", "Tea", D("3.00"), 2), ("Cold", "Ice", D("4.00"), 1), ("Cold", None, D("8.00"), 1)], key=str)
    assert rows(charts.sales_by_cost_bin(sold, 2)) == [
        (1, "Hot", 1.0, 2.0, D("1.00")), (2, "Cold", 2.0, 3.0, D("4.00")), (2, "Hot", 2.0, 3.0, D("2.00"))]


def test_segment_charts(spark):
    people = spark.createDataFrame([(i, i, 1, D(i), "Loyal") for i in (1, 2, 3, 4, 100)],
                                   "customer_id long, recency int, frequency long, monetary decimal(18,2), segment string")
    counts = spark.createDataFrame([("Loyal", 3), ("Lost", 1)], "segment string, count long")
    assert rows(charts.segment_share(counts)) == [("Lost", 1, 0.25), ("Loyal", 3, 0.75)]
    assert rows(charts.rfm_points(people), "customer_id", "segment")[0] == (1, "Loyal")
    box = {r["metric"]: r for r in charts.segment_box_stats(people).collect()}["recency"].asDict()
    assert (box["q1"], box["median"], box["q3"]) == (2, 3, 4)


def test_profiles(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (4, ""), (None, None), (7, "A"), (7, "b")], "n long, s string")
    (stats,) = profiling.describe_columns(table).collect()
    # Values 1 1 4 7 7: squared distances from the mean 4 add up to 36.
    assert tuple(stats) == ("n", 5, 1, 4.0, 3.0, 1.0, 1.0, 4.0, 7.0, 7.0)
    assert rows(profiling.null_counts(table)) == [("n", 1), ("s", 1)]
    assert rows(profiling.distinct_counts(table)) == [("n", 4), ("s", 5)]
    assert rows(profiling.distinct_values(table.select("n"))) == sorted([("n", v) for v in ("1", "4", "7", None)], key=str)
    assert rows(profiling.duplicate_row_count(table)) == [(2,)]
    keys = spark.createDataFrame([(1,), (4,)], "k long")
    assert rows(profiling.orphan_key_counts({"n to k": (table, "n", keys, "k")})) == [("n to k", 5, 2, 1)]
