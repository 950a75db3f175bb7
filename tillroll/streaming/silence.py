"""Stores that stop sending sale lines, noticed while exports arrive.

Every export that names a store is a sign of life of it. Each micro-batch adds
its signs, one row per store and export time, to a small table, from which the
silences so far follow whatever the batches were. What is open after a batch is
reported with it, without waiting for the store's next line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.subquery import one_row
from tillroll.sources.batches import commit, committed_folder, new_batch_folder, read_committed
from tillroll.streaming.ingest import BATCH_BYTES, export_stream, run_available

SIGN_SCHEMA = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("exported_at", T.TimestampType())])
SILENCE_SCHEMA = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("last_seen", T.TimestampType())])


def silences(signs: DataFrame, max_hours: int) -> DataFrame:
    """Times in which a store sent nothing for more than ``max_hours``; ``resumed_at`` is null while one lasts.

    A store that sent nothing since is silent if the latest export, of lines without a store too, is that much later.
    """
    signs, stores = signs.distinct(), signs.where(F.col("store_id").isNotNull()).distinct()
    following = F.lead("exported_at").over(Window.partitionBy("store_id").orderBy("exported_at"))
    now = one_row(signs.agg(F.max("exported_at").alias("latest")))["latest"]
    length = F.unix_micros(F.coalesce("resumed_at", now)) - F.unix_micros("last_seen")
    return (
        stores.select("store_id", F.col("exported_at").alias("last_seen"), following.alias("resumed_at"))
        .where(length > max_hours * 3_600_000_000)
    )


def watch_batch(batch: DataFrame, batch_id: int, signs_dir: str, reports_dir: str, max_hours: int) -> None:
    """Add a micro-batch's signs of life, then report the silences that have become known with it and still last."""
    spark = batch.sparkSession
    if not committed_folder(spark, signs_dir, batch_id):
        folder = new_batch_folder(signs_dir, batch_id)
        batch.select("store_id", "exported_at").distinct().write.mode("errorifexists").parquet(folder)
        commit(spark, signs_dir, batch_id, folder)
    if not committed_folder(spark, reports_dir, batch_id):
        folder = new_batch_folder(reports_dir, batch_id)
        lasting = silences(read_committed(spark, signs_dir, SIGN_SCHEMA), max_hours).where(F.col("resumed_at").isNull())
        reported = read_committed(spark, reports_dir, SILENCE_SCHEMA, before=batch_id)
        lasting = lasting.drop("resumed_at").join(reported, ["store_id", "last_seen"], "left_anti")
        lasting.write.mode("errorifexists").parquet(folder)
        commit(spark, reports_dir, batch_id, folder)


def watch_stores(
    spark: SparkSession,
    source: str,
    signs_dir: str,
    reports_dir: str,
    checkpoint_dir: str,
    max_hours: int = 36,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process every export file available under ``source``; return all silences so far, ended ones too."""
    run_available(
        export_stream(spark, source, batch_bytes),
        lambda df, batch_id: watch_batch(df, batch_id, signs_dir, reports_dir, max_hours),
        checkpoint_dir,
    )
    return silences(read_committed(spark, signs_dir, SIGN_SCHEMA), max_hours)
