"""Removal of passages that repeat earlier text, by winnowing over line hashes.

Every line is hashed, and a window is the shortest run of whole lines that
starts or ends at a given line and holds at least ``min_words`` words. The
smallest line hash of a window is its fingerprint: equal passages of that length
always hold an equal window and so share a fingerprint, however much text
surrounds them.

Fingerprints that stand in one place only, which most do, are dropped. At the
others, whole windows are compared and matched to their first occurrence; the
matched windows that touch or overlap are merged. Of an agreeing passage, the
windows that start at its lines reach its first line and those that end at them
its last, so each match extends to both sides as far as the texts agree. These
runs are deleted wherever they are not the first.

All steps are DataFrame operations. Places of a fingerprint are joined to one
first place each, never to each other, so a passage in a third of all
documents costs one row per document that has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.llm.columns import unused_names
from tillroll.session import write_intermediate

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["_id", "_text"]


def line_windows(docs: DataFrame, min_words: int, id_column: str, text_column: str) -> DataFrame:
    """All windows: document key, first and last line, the line with words before, fingerprint and content hash."""
    # Numbered before the lines are split off, so that all lines of a row share its number.
    rows = docs.select(
        F.col(id_column).alias("_id"), F.col(text_column).alias("_whole"), F.monotonically_increasing_id().alias("_row")
    )
    lines = (
        rows.select(
            "_id", "_row", F.xxhash64("_whole").alias("_text"),
            F.posexplode(F.split("_whole", "\n")).alias("line", "content"),
        )
        .select(
            *KEY, "_row", "line",
            F.xxhash64(F.btrim("content", F.lit(" \t\r"))).alias("hash"),
            F.regexp_count("content", F.lit(WORD)).cast("long").alias("words"),
        )
        .where(F.col("words") > 0)
    )
    by_line = Window.partitionBy("_row").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("_row").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("_row").orderBy("through").rangeBetween(1 - min_words, 0)

    def window(lines_of: WindowSpec) -> Column:
        return F.struct(
            F.min("line").over(lines_of).alias("first"),
            F.max("line").over(lines_of).alias("last"),
            F.min("above").over(lines_of).alias("above"),
            F.min("hash").over(lines_of).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(lines_of)).alias("content"),
        )

    # A window that ends at a line and is too short without it also starts at its first line.
    return (
        lines.withColumn("before", F.coalesce(F.sum("words").over(by_line), F.lit(0)))
        .withColumn("above", F.coalesce(F.max("line").over(by_line), F.lit(-1)))
        .withColumn("through", F.col("before") + F.col("words"))
        .select(
            *KEY,
            F.when(F.sum("words").over(ahead) >= min_words, window(ahead)).alias("starting"),
            F.when(F.sum("words").over(behind) - F.col("words") >= min_words, window(behind)).alias("ending"),
        )
        .select(*KEY, F.explode(F.array("starting", "ending")).alias("window"))
        .where(F.col("window").isNotNull())
        .select(*KEY, "window.*")
    )


def repeated_runs(
    docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Runs of lines that repeat earlier text: document key and an array ``runs`` of (first, last) lines."""
    windows = write_intermediate(line_windows(docs, min_words, id_column, text_column), "line-windows")
    place = F.struct(*KEY, "first", "last")
    # Both tables of counted marks are written before they are joined: Spark can
    # then split the rows of a very common mark among tasks.
    shared = write_intermediate(
        windows.groupBy("mark")
        .agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("mark"),
        "line-marks",
    )
    hits = write_intermediate(windows.join(shared, "mark", "left_semi"), "line-hits")
    origin = write_intermediate(
        hits.groupBy("mark", "content")
        .agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
        .where(F.col("origin") != F.col("latest"))
        .drop("latest"),
        "line-origins",
    )
    inside = F.col("_id").eqNullSafe(F.col("origin._id")) & (F.col("_text") == F.col("origin._text"))
    later = (
        hits.join(origin, ["mark", "content"])
        .withColumn("first", F.when(inside, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")))
        .withColumn("above", F.when(inside, F.greatest("above", F.col("origin.last"))).otherwise(F.col("above")))
        .where((~inside | (F.col("last") > F.col("origin.last"))) & (F.col("first") <= F.col("last")))
        .select(*KEY, "first", "last", "above")
    )
    in_order = Window.partitionBy(*KEY).orderBy("first", "last")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        later.withColumn("reached", F.max("last").over(so_far))
        .withColumn("starts", F.coalesce(F.col("above") > F.col("reached"), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*KEY, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Delete every run of lines of ``min_words`` words or more that repeats earlier text.

    Earlier means a smaller id, or the same document further up. Returns all
    rows and columns of ``docs`` with the shortened text, plus
    ``lines_removed`` (long). A document made only of repeats stays with an
    empty text. Null and empty texts come back as they are. Lines are compared
    without white space at their ends; lines without words match nothing but
    go with the run around them. Rows that repeat id and text count as one
    document. A column of ``docs`` called ``lines_removed`` is replaced.
    """
    of, hashed, found = unused_names(docs, "run_id", "run_text", "runs")
    runs = repeated_runs(docs, min_words, id_column, text_column).toDF(of, hashed, found)
    same = docs[id_column].eqNullSafe(F.col(of)) & (F.xxhash64(docs[text_column]) == F.col(hashed))
    lines = F.split(F.col(text_column), "\n")
    kept = F.filter(
        lines,
        lambda line, i: ~F.exists(found, lambda run: (run["first"] <= i) & (run["last"] >= i)),
    )
    removed = F.aggregate(found, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    text = F.when(F.col(found).isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    return (
        docs.join(runs, same, "left")
        .withColumn(text_column, text)
        .withColumn("lines_removed", F.coalesce(removed, F.lit(0).cast("long")))
        .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")
    )
