"""Summaries refreshed file by file, late line alerts, and quarantined copies, on made-up exports."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.rows import customer, customers_df, line, lines_df, product, products_df, store, stores_df
from tillroll.operators import cleaning
from tillroll.plans import runs
from tillroll.streaming import alerts


def _at(month, day):
    return dt.datetime(2022, month, day, 2, tzinfo=dt.timezone.utc)


FILES = [
    [line(tid=1, customer=1, price="2.505"), line(tid=1, customer=1, product=2, price="1.005"), line(tid=2, customer=2)],
    # Repeats a line, adds to an old receipt, and takes customer 1 over the threshold.
    [line(tid=1, customer=1, price="2,505"), line(tid=1, customer=1, qty=3, price="0.005"), line(tid=3, customer=1, date="2/1/2022")],
    [line(tid=4, customer=2, store=2, date="4/1/2022"), line(tid=5, customer=77, product=99)],
]


def _folder(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-refresh-")
    rows = [r[:10] + (f"sales/{i}.csv", r[11]) for i, f in enumerate(FILES) for r in f]
    for name, df in (
        ("line", lines_df(spark, rows)), ("customer", customers_df(spark, [customer(1), customer(2)])),
        ("product", products_df(spark, [product(1), product(2)])), ("store", stores_df(spark, [store(1), store(2)])),
    ):
        df.write.parquet(f"{folder}/pos_{name}.parquet")
    return folder


def test_late_lines_are_reported_once_with_their_first_export(spark):
    root = tempfile.mkdtemp(prefix="tillroll-alerts-")
    batches = [
        [line(tid=1, exported=_at(3, 8)), line(tid=2, exported=_at(3, 9)), line(tid=2, exported=_at(3, 12))],
        # On time before, or reported before, in other words; and one that is new and late.
        [line(tid=1, time="7:05", exported=_at(3, 20)), line(tid=2, time="7:05", exported=_at(3, 20)),
         line(tid=3, exported=_at(3, 20)), line(tid=3, time="7:05", exported=_at(3, 21)), line(tid=4, price=None, exported=_at(3, 20))],
    ]
    for split in (batches, [batches[0] + batches[1]]):
        for i, rows in enumerate(split):
            lines_df(spark, rows).coalesce(1).write.parquet(f"{root}/{len(split)}/exports/{i}")
        found = alerts.alert_late_lines(
            spark, f"{root}/{len(split)}/exports/*/*.parquet", f"{root}/{len(split)}/lines", f"{root}/{len(split)}/alerts",
            f"{root}/{len(split)}/checkpoint", batch_bytes=1,
        )
        assert sorted((r["id"], r["delay_days"]) for r in found.collect()) == [(2, 2), (3, 13)]


def test_late_lines_do_not_depend_on_the_order_of_files(spark):
    # The later export of the first two lines is read first; the second is written in other words there.
    early = [line(tid=1, exported=_at(3, 8)), line(tid=2, exported=_at(3, 8)), line(tid=3, exported=_at(3, 12))]
    late = [line(tid=1, exported=_at(3, 20)), line(tid=2, time="7:05", exported=_at(3, 20)), line(tid=3, exported=_at(3, 20))]
    for split in ([late, early], [early, late], [late + early]):
        root = tempfile.mkdtemp(prefix="tillroll-alerts-")
        for i, rows in enumerate(split):
            lines_df(spark, rows).coalesce(1).write.parquet(f"{root}/exports/{i}")
        found = alerts.alert_late_lines(
            spark, f"{root}/exports/*/*.parquet", f"{root}/lines", f"{root}/alerts", f"{root}/checkpoint", batch_bytes=1
        )
        assert [(r["id"], r["delay_days"]) for r in found.collect()] == [(3, 5)]


def test_counted_lines_are_written_one_by_one(spark):
    counted = spark.createDataFrame([("a", 25), ("b", 1), (None, 10)], "reason string, lines long")
    found = runs.one_row_a_line(counted, share=10).groupBy("reason").agg(F.count(F.lit(1))).collect()
    assert {tuple(r) for r in found} == {("a", 25), ("b", 1), (None, 10)}
