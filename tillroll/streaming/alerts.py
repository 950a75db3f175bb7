"""Alerts for sale lines that arrive long after their sale, so that late tills can be chased.

A line arrives with the first export that has it, however date, time and price
are written there, and is reported with the micro-batch that brings it. Files may
be read in another order than they were exported: when an earlier export of a
reported line turns up, it is added, and counts from then on. So the result does
not depend on how files are dealt over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import SALES_COLUMNS, to_clean_sales
from tillroll.session import write_intermediate
from tillroll.sources.batches import commit, committed_folder, in_months_of, new_batch_folder, read_committed
from tillroll.streaming.ingest import ACCEPTED_SCHEMA, BATCH_BYTES, accept_batch, export_stream, new_sales, run_available

ALERT_COLUMNS = "exported_at timestamp, delay_days int"


def _alert_schema(spark: SparkSession) -> T.StructType:
    sales = to_clean_sales(spark.createDataFrame([], ACCEPTED_SCHEMA)).schema
    return T.StructType(sales.fields + T.StructType.fromDDL(ALERT_COLUMNS).fields)


def _renamed(accepted: DataFrame) -> DataFrame:
    return accepted.withColumnsRenamed({"transaction_id": "id", "quantity_sold": "quantity"})


def _with_delay(lines: DataFrame, *more: str) -> DataFrame:
    """Each sale with its earliest export and the days until then."""
    export_day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    first = lines.groupBy(*SALES_COLUMNS, *more).agg(F.min("exported_at").alias("exported_at"))
    return first.withColumn("delay_days", F.datediff(export_day, F.to_date("time")))


def late_arrivals(arrived: DataFrame, held: DataFrame, max_days: int) -> DataFrame:
    """Lines of ``arrived`` exported more than ``max_days`` after their sale and not among ``held``.

    Days are calendar days, those of exports in UTC. Both inputs are accepted lines.
    """
    late = write_intermediate(
        _with_delay(_renamed(arrived), "sale_month").where(F.col("delay_days") > max_days), "late-lines"
    )
    known = _renamed(in_months_of(held, late)).select(*SALES_COLUMNS)
    return late.join(known, SALES_COLUMNS, "left_anti").select(*SALES_COLUMNS, "exported_at", "delay_days")


def alert_batch(batch: DataFrame, batch_id: int, lines_dir: str, alerts_dir: str, max_days: int) -> None:
    """Accept a micro-batch's lines and append its late ones to the alerts."""
    spark = batch.sparkSession
    if committed_folder(spark, alerts_dir, batch_id):
        return
    accepted = accept_batch(batch, batch_id, lines_dir) or committed_folder(spark, lines_dir, batch_id)
    arrived = spark.read.schema(ACCEPTED_SCHEMA).option("basePath", accepted).parquet(accepted)
    held = read_committed(spark, lines_dir, ACCEPTED_SCHEMA, before=batch_id)
    folder = new_batch_folder(alerts_dir, batch_id)
    reported = read_committed(spark, alerts_dir, _alert_schema(spark), before=batch_id)
    late = late_arrivals(new_sales(arrived), held, max_days)
    if not reported.isEmpty():
        again = _with_delay(_renamed(arrived)).join(reported.select(*SALES_COLUMNS).distinct(), SALES_COLUMNS, "left_semi")
        late = late.unionByName(again.select(*late.columns))
    late.write.mode("errorifexists").parquet(folder)
    commit(spark, alerts_dir, batch_id, folder)


def alert_late_lines(
    spark: SparkSession,
    source: str,
    lines_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    max_days: int = 1,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process every export file available under ``source``; return all alerts so far."""
    run_available(
        export_stream(spark, source, batch_bytes),
        lambda df, batch_id: alert_batch(df, batch_id, lines_dir, alerts_dir, max_days),
        checkpoint_dir,
    )
    return _with_delay(read_committed(spark, alerts_dir, _alert_schema(spark))).where(F.col("delay_days") > max_days)
