"""Business reports on a few made-up lines with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.rows import customer, customers_df, line, lines_df, product, products_df, rows
from tillroll.operators import cleaning, insights, summaries
from tillroll.operators.channels import split_channels


@pytest.fixture(scope="module")
def lines(spark):
    """Customer 1 buys in January and March, 2 in February, 3 once in August 2021; nobody is a heavy account."""
    sales = cleaning.clean_sales(lines_df(spark, [
        line(tid=1, customer=1, date="1/31/2022", price="4.00", qty=2), line(tid=1, customer=1, date="1/31/2022", product=2, price="1.00"),
        line(tid=2, customer=1, date="3/31/2022", price="2.00", staff=2), line(tid=3, customer=2, date="2/28/2022", price="10.00", store=2),
        line(tid=4, customer=2, date="2/28/2022", product=99, price="7.00", store=2), line(tid=5, customer=3, date="8/31/2021", price="0.50"),
    ]))
    return split_channels(sales, 1000)


@pytest.fixture(scope="module")
def catalogue(spark):
    return cleaning.clean_product(products_df(spark, [
        product(1, cost="3.0000", promo="Y"), product(1, cost="2.0000"), product(2, cost="0.2500", name="Milk"), product(3, name="Mug"),
    ]))


def test_margin_of_six_months_up_to_a_month_end(spark, lines, catalogue):
    # 30 September is where the window starts, so the sale in August is out; product 99 is not in the catalogue.
    assert rows(insights.six_month_store_margin(lines, catalogue)) == [
        ("B2C", 1, D("11.00"), D("6.25"), D("4.75"), 4.75 / 11, 11 / 21),
        ("B2C", 2, D("10.00"), D("2.00"), D("8.00"), 0.8, 10 / 21),
    ]


def test_cohorts_list_months_without_buyers(spark, lines):
    month = lambda m: dt.date(2022, m, 1)
    found = rows(insights.monthly_cohort_retention(lines.where("time >= '2022-01-01'")))
    assert found == [
        (month(1), month(1), 0, 1, 1, 1.0), (month(1), month(2), 1, 1, 0, 0.0), (month(1), month(3), 2, 1, 1, 1.0),
        (month(2), month(2), 0, 1, 1, 1.0), (month(2), month(3), 1, 1, 0, 0.0),
    ]


def test_new_and_returning_buyers(spark, lines):
    assert rows(insights.monthly_new_returning(lines.where("time >= '2022-01-01'"))) == [
        (dt.date(2022, 1, 1), "new", 1, D("9.00")), (dt.date(2022, 2, 1), "new", 1, D("17.00")),
        (dt.date(2022, 3, 1), "returning", 1, D("2.00")),
    ]


def test_staff_commission_counts_the_whole_last_day(spark, lines):
    assert rows(insights.staff_q1_commission(lines)) == [
        ("2022Q1", 1, D("26.00"), D("1.30"), 26 / 28, 1), ("2022Q1", 2, D("2.00"), D("0.10"), 2 / 28, 2),
    ]


def test_baskets_per_store_and_month(spark, lines):
    found = rows(insights.store_basket_stats(lines.where("time >= '2022-01-01'")))
    assert found == [
        ("B2C", 1, dt.date(2022, 1, 1), 1, 2, 3, D("9.00"), 9.0, 2.0), ("B2C", 1, dt.date(2022, 3, 1), 1, 1, 1, D("2.00"), 2.0, 1.0),
        ("B2C", 2, dt.date(2022, 2, 1), 2, 2, 2, D("17.00"), 8.5, 1.0),
    ]


def test_prices_charged_against_the_list(spark, lines, catalogue):
    one_row_each = catalogue.where("not is_promo")
    found = rows(summaries.price_list_gap(summaries.total_by_product(lines, one_row_each)))
    # Five cups sold at 20.50 altogether would have cost 3.00 each.
    assert found == [("B2C", 1, 5, D("20.50"), D("15.00"), D("5.50")), ("B2C", 2, 1, D("1.00"), D("3.00"), D("-2.00"))]


def test_what_was_never_sold_and_who_never_bought(spark, lines, catalogue):
    assert rows(summaries.unsold_products(lines, catalogue), "channel", "id", "name") == [("B2C", 3, "Mug")]
    people = cleaning.clean_customer(customers_df(spark, [customer(1), customer(8, since="5/1/2020"), customer(8, since="3/1/2020")]), 2022)
    assert rows(summaries.customers_without_purchase(people, lines)) == [(8, dt.date(2020, 3, 1))]


def test_late_lines_per_file_and_sale_year(spark):
    at = lambda *day: dt.datetime(*day, 2, tzinfo=dt.timezone.utc)
    raw = lines_df(spark, [
        line(date="12/31/2021", exported=at(2022, 1, 10)), line(date="12/31/2021", exported=at(2022, 1, 1)),
        line(date="1/1/2022", exported=at(2022, 1, 2)), line(date=None, exported=at(2022, 1, 2)),
    ])
    assert rows(insights.late_export_lines(raw)) == [("sales/2022.csv", 2021, 2, 2, 10), ("sales/2022.csv", 2022, 1, 0, 1)]
