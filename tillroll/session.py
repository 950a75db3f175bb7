"""Session helpers: where shared intermediate and output data lives.

On a cluster, lineage cuts and written tables must land in a folder every
executor can reach. The cluster names that folder in ``spark.checkpoint.dir``;
we read it from the session and only fall back to a fresh local folder when
Spark runs in local mode with no setting at all.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tillroll.warehouse.dir"
# Of tables as long as the sale lines: smaller than Spark's default, and as quick to read.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    Uses the ``tillroll.warehouse.dir`` setting when present, otherwise a
    ``tillroll-warehouse`` folder beside the shared checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tillroll-warehouse"


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder in shared storage for one job's files."""
    return f"{warehouse_dir(spark)}/scratch/{purpose}/{new_run_id()}"


def write_intermediate(df, purpose: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet into a fresh folder of the shared checkpoint area
    and return a DataFrame reading it back.

    Cuts lineage for large intermediates that several branches read: the
    upstream plan runs once, the copy is compressed and columnar, and a lost
    executor re-reads the files instead of recomputing from raw exports.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tillroll-intermediate/{purpose}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
