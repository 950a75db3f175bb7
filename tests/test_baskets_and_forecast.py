"""Basket sizes, products bought together, forecasts and segment moves against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import baskets, forecast, rfm

SALES = "channel string, id long, customer_id long, product_id long, quantity long, price decimal(18,4), staff_id long, store_id long, time timestamp_ntz"


def sold(order, product, quantity=1, price="1.00", store=1, channel="B2C", day=dt.datetime(2022, 1, 1), customer=1):
    return (channel, order, customer, product, quantity, Decimal(price), 1, store, day)


def test_basket_sizes_and_quartiles(spark):
    # Three orders of 1, 1 and 3 lines; one line is repeated. Another channel's order stays apart.
    rows = [sold(1, 7, 2), sold(2, 7, 5), sold(3, 7), sold(3, 7), sold(3, 8, 2), sold(1, 7, 9, channel="B2B")]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in baskets.basket_sizes(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {
        ("B2C", 1, "lines", 1): (2, 1.0, 1.0, 2.0), ("B2C", 1, "lines", 3): (1, 1.0, 1.0, 2.0),
        ("B2C", 1, "quantity", 2): (1, 3.0, 4.0, 4.5), ("B2C", 1, "quantity", 5): (1, 3.0, 4.0, 4.5),
        ("B2C", 1, "quantity", 4): (1, 3.0, 4.0, 4.5),
        ("B2B", 1, "lines", 1): (1, 1.0, 1.0, 1.0), ("B2B", 1, "quantity", 9): (1, 9.0, 9.0, 9.0),
    }


def test_products_bought_together(spark):
    rows = [sold(1, 7), sold(1, 8), sold(1, 8), sold(2, 7), sold(2, 8), sold(3, 7), sold(4, 9)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.bought_together(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {(7, 8): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)), (8, 7): (2, 1.0, pytest.approx(4 / 3))}


def test_forecast_is_the_mean_of_the_weekday(spark):
    last = dt.datetime(2022, 4, 30)
    ago = lambda days: last - dt.timedelta(days)
    rows = [sold(1, 1, price="8.00", day=last), sold(2, 1, price="4.00", day=ago(7)), sold(3, 1, price="2.00", day=ago(29)),
            sold(4, 1, price="99.00", day=ago(56)), sold(5, 1, price="1.00", store=2, day=ago(200))]
    found = {(r["store_id"], (r["date"] - last.date()).days): (r["actual"], r["forecast"])
             for r in forecast.store_sales_forecast(spark.createDataFrame(rows, SALES)).collect()}
    assert sorted(d for s, d in found if s == 1) == list(range(-27, 29)) and len(found) == 112
    assert {d: f for (s, d), (_, f) in found.items() if s == 1 and f} == {
        7: 3.0, 14: 3.0, 21: 3.0, 28: 3.0, -22: 0.5, -15: 0.5, -8: 0.5, -1: 0.5}
    assert found[1, 0][0] == 8 and found[1, -7][0] == 4 and found[1, -1][0] == 0 and found[1, 1][0] is None
    assert {f for (s, _), (_, f) in found.items() if s == 2} == {0.0}


def test_segment_moves_count_every_customer_once(spark):
    # Customer c buys c times in January; customer 7 comes only in March.
    rows = [sold(i, 1, price=f"{c}.00", customer=c, day=dt.datetime(2022, 1, c, i)) for c in range(1, 7) for i in range(c)]
    rows += [sold(50 + i, 1, price="7.00", customer=7, day=dt.datetime(2022, 3, 1, i)) for i in range(7)]
    moves = rfm.segment_migration(spark.createDataFrame(rows, SALES), "2022-02-01", "2022-05-01").collect()
    assert sum(r["customers"] for r in moves) == 7
    assert [(r["to_segment"], r["customers"]) for r in moves if r["from_segment"] is None] == [("champions", 1)]
