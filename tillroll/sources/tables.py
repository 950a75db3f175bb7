"""Writing result tables, verified, into versioned run folders.

A job run writes every table into its own fresh folder
``<warehouse>/<source>/<job>/<run id>/<table>`` and, once all tables are
written and checked, records the run as complete in ``<job>/_runs``. Readers
take the newest complete run, so a new run replaces the previous output for
every reader, a failed run never exposes half its tables, and no job ever
deletes data it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import COMPRESSION, new_run_id, warehouse_dir

RUN_SCHEMA = "run string, made_from string"


def source_key(data_dir: str) -> str:
    """Short, stable folder name for a source folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1]) or "source"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    return f"{warehouse_dir(spark)}/{source_key(data_dir)}/{job}"


def start_run(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of a new run of ``job`` over ``data_dir``."""
    return f"{job_root(spark, data_dir, job)}/{new_run_id()}"


def _record(spark: SparkSession, run_dir: str, state: str, made_from: str) -> None:
    root, run_id = run_dir.rsplit("/", 1)
    spark.createDataFrame([(run_id, made_from)], RUN_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{root}/{state}/{run_id}"
    )


def _newest(spark: SparkSession, root: str, state: str, made_from: str | None) -> str | None:
    try:
        runs = spark.read.schema(RUN_SCHEMA).json(f"{root}/{state}/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if made_from is not None:
        runs = runs.where(F.col("made_from") == made_from)
    return runs.agg(F.max("run")).first()[0]


def finish_run(spark: SparkSession, run_dir: str, made_from: str = "") -> None:
    """Record ``run_dir`` as complete; ``made_from`` says which input it was made from."""
    _record(spark, run_dir, "_runs", made_from)


def latest_run(spark: SparkSession, data_dir: str, job: str, made_from: str | None = None) -> str | None:
    """Folder of the newest complete run of ``job`` (from the given input, if one is named), or None."""
    root = job_root(spark, data_dir, job)
    newest = _newest(spark, root, "_runs", made_from)
    return f"{root}/{newest}" if newest else None


def resume_run(spark: SparkSession, data_dir: str, job: str, made_from: str) -> str:
    """Folder of the newest run of ``job`` from this input if it was stopped, else of a new run.

    For jobs that save their progress. Two runs of a job over one source must not overlap.
    """
    root = job_root(spark, data_dir, job)
    newest = _newest(spark, root, "_started", made_from)
    if newest and newest != _newest(spark, root, "_runs", made_from):
        return f"{root}/{newest}"
    run_dir = start_run(spark, data_dir, job)
    _record(spark, run_dir, "_started", made_from)
    return run_dir


def file_state(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the name, size and change time of every file under ``paths``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count("path"), F.bit_xor(digest)).first()))


def _digest(df: DataFrame) -> tuple:
    """Row count and two sums of 64-bit row hashes, whatever the order of the rows; nulls count by their place."""
    values = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, each as often, in any order.

    Every value of every row is read and hashed in place, and only the sums of
    the hashes are compared, so no row is shuffled. Different tables would pass
    as equal with a chance of one in 2**128.
    """
    return _digest(a) == _digest(b.select(*a.columns))


def write_verified(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet, read it back with its schema, fail unless equal.

    Returns the row count of the written table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    back = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    found = _digest(back)
    if found != _digest(df):
        raise RuntimeError(f"table written to {path} does not read back equal")
    return found[0]
