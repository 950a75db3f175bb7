"""Closing the books month by month.

A month's books close a day after its end, since tills export the night after
a sale. A line that arrives later is a correction in the first month still
open, so that a figure once reported never changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import line_total, round_money
from tillroll.plans.runs import stream_sales_ingest
from tillroll.sources.batches import commit, committed_folder, new_batch_folder, read_committed
from tillroll.sources.raw import table_path
from tillroll.sources.tables import file_state, finish_run, resume_run
from tillroll.session import write_intermediate

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("booked_month", T.DateType()),
        T.StructField("sale_month", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total", T.DecimalType(18, 2)),
    ]
)


def booked_lines(accepted: DataFrame) -> DataFrame:
    """Accepted lines with the month of their sale and the month in whose books they belong."""
    sold = F.trunc(F.to_date("time"), "month")
    # The UTC date a day before the arrival lies in the earliest month that was still open then.
    day_before = F.date_from_unix_date((F.floor(F.unix_seconds("exported_at") / 86400) - 1).cast("int"))
    return accepted.select(
        F.greatest(sold, F.trunc(day_before, "month")).alias("booked_month"), sold.alias("sale_month"),
        "store_id", "quantity", "price",
    )


def close_month(spark: SparkSession, books_dir: str, booked: DataFrame, month: dt.date) -> None:
    """Write the books of ``month``; a month that is closed already stays as it is."""
    number = month.year * 100 + month.month
    if committed_folder(spark, books_dir, number):
        return
    books = booked.where(F.col("booked_month") == month).groupBy("booked_month", "sale_month", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        round_money(F.sum(line_total())).alias("total"),
    )
    folder = new_batch_folder(books_dir, number)
    books.write.mode("errorifexists").parquet(folder)
    commit(spark, books_dir, number, folder)


def read_books(spark: SparkSession, books_dir: str) -> DataFrame:
    """The books of all closed months."""
    return read_committed(spark, books_dir, BOOKS_SCHEMA)


def month_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the sale exports, close one month after another and return the books; a stopped run is continued."""
    made_from = file_state(spark, [table_path(data_dir, "pos_line")])
    run_dir = resume_run(spark, data_dir, "month_close", made_from)
    booked = write_intermediate(
        booked_lines(stream_sales_ingest(spark, data_dir)), "booked-lines", partition_by=["booked_month"]
    )
    for (month,) in booked.select("booked_month").distinct().orderBy("booked_month").collect():
        close_month(spark, f"{run_dir}/books", booked, month)
    finish_run(spark, run_dir, made_from)
    return read_books(spark, f"{run_dir}/books")
