"""Builders of small raw tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.raw import CUSTOMER_SCHEMA, EMPLOYEE_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA

EXPORTED = dt.datetime(2022, 1, 2, 2, 0, tzinfo=dt.timezone.utc)


def line(tid=1, date="3/7/2022", time="7:05:00", store=1, staff=1, customer=10, product=1,
         qty=1, price="2.50", promo="N", file="sales/2022.csv", exported=EXPORTED):
    return (tid, date, time, store, staff, customer, product, qty, price, promo, file, exported)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def customer(cid=10, store=1, name="Ana", email="a@example.com", since="1/2/2019",
             card="L-1", birth="12/31/1990", gender="F"):
    return (cid, store, name, email, since, card, birth, gender)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def product(pid=1, group="Hot Drinks", category="Brewed", type_="Cups", name="Tea",
            desc="A cup", unit="350 ml", cost="1.0000", wholesale="2.0000", retail="3.0000",
            tax="N", promo="N", new="N"):
    return (pid, group, category, type_, name, desc, unit, Decimal(cost), Decimal(wholesale),
            Decimal(retail), tax, promo, new)


def products_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def store(sid=1, type_="cafe", sq=900, address="1 Main St", lon=-71.0, lat=44.0, manager=5):
    return (sid, type_, sq, address, "Town", "ST", "00123", lon, lat, manager, "Centre")


def stores_df(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA)


def employees_df(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def rows(df, *columns):
    """Rows of a result as tuples in a fixed order."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)
