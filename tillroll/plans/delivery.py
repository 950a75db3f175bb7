"""Delivery of cleaned and segmented tables as sorted CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans import runs
from tillroll.session import write_intermediate
from tillroll.sources.csv import READ_OPTIONS, write_csv
from tillroll.sources.tables import finish_run, start_run

# Column that orders each table; a minus means from the highest down.
TABLE_ORDER = {
    "customer": "id", "store": "id", "employee": "id", "product": "id", "customer_per_store": "store",
    "non_retail": "customer_id", "rfm": "-frequency", "segment": "-frequency", "segment_count": "count",
}
CHANNEL_ORDER = {
    "sales": "id", "total_by_order": "id", "order_by_date": "date", "order_by_month": "month",
    "total_by_product": "product_id", "total_by_customer": "customer_id", "total_by_store": "store_id",
}


def write_sorted_csv(df: DataFrame, path: str, order: str) -> None:
    """Write a table as CSV whose files, by name, hold its rows in order.

    Rows are dealt over tasks by ranges of the column. Those with equal values
    are ordered by a hash, so a value that most rows share still fills several files.
    """
    column = F.col(order.removeprefix("-"))
    write_csv(df.orderBy(column.desc() if order.startswith("-") else column.asc(), F.xxhash64(*df.columns)), path)


def rows_in_file_order(spark: SparkSession, tables: list[tuple[str, str, T.StructType, str]]) -> DataFrame:
    """Rows of CSV tables (name, path, schema, column) as output, position and the column's value as text.

    A large file is read by several tasks, except where text could hold line breaks.
    Each reads its part from the top, so a row's position is its place in the part
    after the rows of earlier parts; the rows stay where they are read.
    """
    found = []
    for name, path, schema, column in tables:
        has_text = any(isinstance(field.dataType, T.StringType) for field in schema)
        read = spark.read.schema(schema).options(**READ_OPTIONS | {"multiLine": str(has_text).lower()}).csv(path)
        found.append(read.select(
            F.lit(name).alias("output"), F.col(column).cast("string").alias("value"),
            F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        ))
    rows = write_intermediate(reduce(DataFrame.unionAll, found), "delivered-rows")
    part = ["output", "_file", "_block"]
    earlier = Window.partitionBy("output").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"), F.min("_line").alias("_first"))
        .select(*part, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    )
    return rows.join(F.broadcast(shifts), part).select(
        "output", (F.col("_line") + F.col("_shift")).alias("position"), "value"
    )


def sorted_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the newest cleaning and segmentation as sorted CSV, for people who read files from the top.

    Returns a row per delivered row, taken from the files: its table, position and sorting value.
    A delivery goes to a new folder; once complete, it replaces the one before as the newest.
    """
    clean_dir, segment_dir = runs.newest_tables(spark, data_dir)
    order = TABLE_ORDER | {f"{channel}_{name}": column for channel in ("b2c", "b2b") for name, column in CHANNEL_ORDER.items()}
    run_dir, delivered = start_run(spark, data_dir, "sorted_delivery"), []
    for name, column in order.items():
        table = spark.read.parquet(f"{segment_dir if name.startswith('segment') else clean_dir}/{name}")
        write_sorted_csv(table, f"{run_dir}/{name}", column)
        delivered.append((name, f"{run_dir}/{name}", table.schema, column.removeprefix("-")))
    rows = rows_in_file_order(spark, delivered)
    finish_run(spark, run_dir, segment_dir)
    return rows
