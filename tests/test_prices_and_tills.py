"""Prices before a sale, busy hours, silent stores and sorted delivery on small built tables. All lines are made up."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.rows import line, lines_df, rows
from tillroll.operators import cleaning, drilldown, pricing
from tillroll.plans import delivery
from tillroll.streaming.silence import watch_stores


def _sales(spark, *built):
    return cleaning.clean_sales(lines_df(spark, list(built)))


def test_regular_price_is_the_latest_strictly_earlier_one(spark):
    sales = _sales(
        spark,
        line(tid=1, date="1/1/2021", price="3.00"), line(tid=2, date="1/1/2021", price="3.50"),
        # Three months later; the promotion is judged by the higher of the two prices, and sets none itself.
        line(tid=3, date="4/1/2021", price="2.80", promo="Y", qty=2), line(tid=4, date="4/2/2021", price="3.50"),
        line(tid=5, date="4/2/2021", time="8:00", price="3.60"), line(tid=6, date="4/2/2021", store=2, price="1.00"),
    )
    found = {r["change"]: tuple(r)[2:] for r in pricing.price_changes(sales).collect()}
    assert {change: (n, q, str(total), regular and str(regular)) for change, (n, q, total, regular) in found.items()} == {
        "none": (3, 3, "7.50", None), "lower": (1, 2, "5.60", "7.00"), "same": (1, 1, "3.50", "3.50"), "higher": (1, 1, "3.60", "3.50"),
    }


def test_busy_hours_count_days_without_orders(spark):
    # Friday 1 January to Friday 15 January 2021: three Fridays, two of each other day.
    sales = _sales(spark, *[line(tid=t, date=d, time="9:10") for t, d in ((1, "1/1/2021"), (2, "1/1/2021"), (3, "1/15/2021"), (4, "1/5/2021"))],
                   line(tid=4, date="1/5/2021", time="9:10", product=2))
    assert rows(drilldown.busy_hours(sales)) == [(1, 2, 9, 1, 2, 0.5, 1), (1, 5, 9, 3, 3, 1.0, 2)]


def test_silences_do_not_depend_on_batches(spark):
    at = lambda day, hour=2: dt.datetime(2022, 1, day, hour, tzinfo=dt.timezone.utc)
    exports = [
        [line(store=1, exported=at(1)), line(store=2, exported=at(1)), line(store=3, exported=at(1))],
        [line(store=1, exported=at(5)), line(store=2, exported=at(2)), line(store=2, exported=at(3, 14))],
        [line(store=3, exported=at(2), price=None), line(store=None, exported=at(6))],
    ]
    found = []
    for split in (exports, [sum(exports, [])]):
        root = tempfile.mkdtemp(prefix="tillroll-silence-")
        for i, batch in enumerate(split):
            lines_df(spark, batch).coalesce(1).write.parquet(f"{root}/exports/{i}")
        run = lambda: watch_stores(spark, f"{root}/exports/*/*.parquet", f"{root}/signs", f"{root}/reports", f"{root}/checkpoint", batch_bytes=1)
        run()
        day = lambda c: F.date_format(c, "d H")
        found.append(rows(run().select("store_id", day("last_seen"), day("resumed_at"))))
    assert found[0] == found[1] == [(1, "1 2", "5 2"), (2, "3 14", None), (3, "2 2", None)]


def test_sorted_files_hold_rows_in_order(spark):
    table = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("frequency"), F.lit("a\nb").alias("name"))
    for frame, order in ((table, "-frequency"), (table.drop("name"), "frequency"), (table.limit(0), "frequency")):
        folder = tempfile.mkdtemp(prefix="tillroll-delivery-") + "/t"
        delivery.write_sorted_csv(frame.repartition(6), folder, order)
        found = delivery.rows_in_file_order(spark, [("t", folder, frame.schema, "frequency")]).orderBy("position").collect()
        values = [int(r["value"]) for r in found]
        assert values == sorted((r["frequency"] for r in frame.collect()), reverse=order[0] == "-")
        assert [r["position"] for r in found] == list(range(1, len(values) + 1))


def test_delivered_rows_are_numbered_without_sorting_them_again(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-delivery-") + "/t"
    table = spark.range(3000).withColumnRenamed("id", "store")
    delivery.write_sorted_csv(table.repartition(4), folder, "store")
    found = delivery.rows_in_file_order(spark, [("t", folder, table.schema, "store")])
    assert not [f for f in found.inputFiles() if "/sequence/" in f]
    assert found.where("position != cast(value as long) + 1").isEmpty() and found.count() == 3000
