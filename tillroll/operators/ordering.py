"""Whole-table ordering operations that stay distributed.

A window with no partition key would pull a whole table into one task, and
``monotonically_increasing_id`` leaves gaps. ``sequence_rows`` numbers sorted
rows 1..n per group without either problem:

1. range-partition on (group, sort key) so each partition holds one
   contiguous slice of the sorted order, and sort within partitions;
2. give each row ``monotonically_increasing_id()``, whose low bits are its
   index inside the partition;
3. write the result once as Parquet in the shared checkpoint folder, so the
   sampled range boundaries cannot change between the branches below (or
   after an executor loss);
4. count rows per (partition, group) -- a table no larger than the number of
   partitions plus groups -- and turn the counts into offsets;
5. add each row's offset to its index inside the partition.

A hot group or sort value is split across partitions by a hash tie-break,
so no task receives more than its share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

ColumnOrName = Column | str


def _sort_column(c: ColumnOrName) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def _by_range(df: DataFrame, key: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``key``.

    Without an explicit count, adaptive execution may merge small adjacent
    partitions; merged partitions are still contiguous slices of the order,
    so numbering stays correct while tiny inputs avoid many tiny tasks.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *key)
    return df.repartitionByRange(*key)


def sequence_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based, gap-free row number within each ``partition_by`` group.

    Rows are numbered in ``order_by`` order; rows equal in the whole sort key
    get distinct numbers in an unspecified order, so give a total order when
    ties matter. ``partition_by`` should have few groups (channels, metrics):
    the per-partition offsets table is broadcast.
    """
    sort_key = [F.col(g).asc() for g in partition_by] + [_sort_column(c) for c in order_by]
    # Balancing tie-break: rows equal in the sort key still spread over partitions.
    balance = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_balance")
    ranged = write_intermediate(
        _by_range(df.withColumn("_balance", balance), [*sort_key, F.col("_balance").asc()], num_partitions)
        .sortWithinPartitions(*sort_key, F.col("_balance").asc())
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
        .drop("_balance"),
        "sequence",
    )
    groups = list(partition_by)
    stats = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if groups else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop(
        "_n"
    )
    joined = ranged.join(F.broadcast(offsets), ["_part", *groups])
    return joined.withColumn(
        name, F.col("_row") - F.col("_first") + F.col("_offset") + F.lit(1)
    ).drop("_part", "_row", "_first", "_offset")


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    partition_by: Sequence[str] = (),
    name: str = "cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: inclusive running sum of ``weight`` in ``order_by`` order per group.

    Rows must be distinct in (``partition_by``, ``order_by``), as value-count
    tables are. Works like ``sequence_rows``: range partitions hold contiguous
    slices of the order, a window sums inside each slice, and a per-slice
    offsets table (bounded by partitions plus groups) carries the sums across
    slices.
    """
    groups = list(partition_by)
    sort_key = [F.col(c).asc() for c in [*groups, *order_by]]
    ranged = write_intermediate(
        _by_range(df, sort_key, num_partitions).withColumn("_part", F.spark_partition_id()),
        "running-total",
    )
    inside = Window.partitionBy("_part", *groups).orderBy(*[F.col(c) for c in order_by])
    local = ranged.withColumn(
        "_local", F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    stats = ranged.groupBy("_part", *groups).agg(F.sum(weight).alias("_w"))
    before = (
        Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    ).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_w").over(before), F.lit(0))).drop(
        "_w"
    )
    return (
        local.join(F.broadcast(offsets), ["_part", *groups])
        .withColumn(name, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )
