"""Table profiling as distributed operators that return tables.

Every statistic is one aggregation pass (or a value count followed by a
small aggregation), so profiling a very large table never brings rows to the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import count_matches, regex_label
from tillroll.operators.quantiles import exact_quantiles
from tillroll.session import write_intermediate

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]


def _long_form(df: DataFrame, columns: Sequence[str], as_text: bool) -> DataFrame:
    pairs = [
        F.struct(
            F.lit(c).alias("column"),
            (F.col(c).cast("string") if as_text else F.col(c).cast(T.DoubleType())).alias("value"),
        )
        for c in columns
    ]
    return df.select(F.explode(F.array(*pairs)).alias("_x")).select("_x.column", "_x.value")


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, nulls, mean, sample std, min, quartiles and max of integer columns.

    The plain statistics come from one global aggregation (one pass, one row
    per column even for an empty table). Quartiles are exact and linearly
    interpolated; they come from value counts, so heavy repetition (ids,
    small quantities) shrinks the work.
    """
    cols = list(columns) if columns is not None else integer_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast(T.DoubleType())
        aggs += [
            F.count(v).alias(f"count{i}"),
            F.count_if(v.isNull()).alias(f"nulls{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"count{i}").cast(T.LongType()).alias("count"),
            F.col(f"nulls{i}").cast(T.LongType()).alias("null_count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    basic = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("_x")).select("_x.*")
    long = _long_form(df, cols, as_text=False)
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"], ["column"])
    # One row per column: a tiny broadcast side.
    return basic.join(F.broadcast(quart.drop("n")), "column", "left").select(
        "column", "count", "null_count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, in one pass; empty strings are values."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast(T.LongType()).alias("nulls")) for c in df.columns]
    return counts.select(F.explode(F.array(*pairs)).alias("_x")).select("_x.column", "_x.nulls")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct values per column, null counting as one value; text compares exactly.

    Timestamps are compared as instants: their local text repeats when clocks go back.
    """
    instants = {f.name: F.unix_micros(f.name) for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    long = _long_form(df.withColumns(instants) if instants else df, df.columns, as_text=True)
    return (
        long.distinct()
        .groupBy("column")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("distinct"))
    )


def distinct_values(df: DataFrame) -> DataFrame:
    """Every distinct (column, value as text) pair, null included."""
    return _long_form(df, df.columns, as_text=True).distinct()


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows equal in every column to at least one other row, every copy counted."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
        .cast(T.LongType())
        .alias("duplicated_rows")
    )


def orphan_key_counts(relations: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """References whose key matches no row of the referenced table.

    ``relations`` maps a name to (referring table, its column, referenced
    table, its key). All reference columns of one referring table are
    unpivoted in a single scan and counted per (relation, value), so a value
    repeated millions of times is one row; one anti-join on (relation,
    value) against the referenced keys then finds the orphans.
    """
    by_source: dict[int, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for name, (src, col, _dst, _key) in relations.items():
        by_source.setdefault(id(src), (src, []))[1].append((name, col))
    refs = None
    for src, pairs in by_source.values():
        long = src.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("relation"), F.col(col).alias("_k"))
                        for name, col in pairs
                    ]
                )
            ).alias("_x")
        ).select("_x.relation", "_x._k")
        refs = long if refs is None else refs.unionByName(long)
    # Written, as it is read twice: for the totals and for the orphans.
    counted = write_intermediate(
        refs.where(F.col("_k").isNotNull()).groupBy("relation", "_k").agg(F.count(F.lit(1)).alias("_n")),
        "references",
    )
    keys = None
    for name, (_src, _col, dst, key) in relations.items():
        ids = dst.select(F.lit(name).alias("relation"), F.col(key).alias("_k"))
        keys = ids if keys is None else keys.unionByName(ids)
    orphan = counted.join(keys.where(F.col("_k").isNotNull()).distinct(), ["relation", "_k"], "left_anti")
    totals = counted.groupBy("relation").agg(F.sum("_n").alias("refs"))
    missing = orphan.groupBy("relation").agg(
        F.sum("_n").alias("orphans"), F.count(F.lit(1)).alias("orphan_values")
    )
    names = counted.sparkSession.createDataFrame([(n,) for n in relations], "relation string")
    return (
        names.join(totals, "relation", "left")
        .join(missing, "relation", "left")
        .select(
            "relation",
            F.coalesce(F.col("refs"), F.lit(0)).cast(T.LongType()).alias("refs"),
            F.coalesce(F.col("orphans"), F.lit(0)).cast(T.LongType()).alias("orphans"),
            F.coalesce(F.col("orphan_values"), F.lit(0)).cast(T.LongType()).alias("orphan_values"),
        )
    )


TIME_FORMATS = [(r"^[0-9]{1,2}:[0-9]{2}$", "H:mm"), (r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$", "H:mm:ss")]
PRICE_FORMATS = [(r"^[0-9]+,[0-9]+$", "decimal comma"), (r"^[0-9]+[.][0-9]+$", "decimal point"), (r"^[0-9]+$", "whole")]


def till_formats(lines: DataFrame) -> DataFrame:
    """Raw sale lines per store and way of writing times and prices, to find tills that are set up differently.

    ``format`` is the name of a known format, or else the text itself; null
    texts are left out. ``separators`` counts its colons, commas and points.
    """
    written = lambda column, formats, marks: F.struct(
        F.lit(column).alias("column"), regex_label(column, formats).alias("format"),
        count_matches(column, marks).cast("long").alias("separators"),
    )
    texts = F.array(written("transaction_time", TIME_FORMATS, ":"), written("unit_price", PRICE_FORMATS, "[.,]"))
    return (
        lines.select("store_id", F.inline(texts)).where(F.col("format").isNotNull())
        .groupBy("store_id", "column", "format", "separators").agg(F.count(F.lit(1)).alias("lines"))
    )
