"""Mixing sources to target weights by pivotal dependent rounding.

Every document should be taken target / size-of-source times, which is rarely
a whole number. The whole part is certain; the rest is a copy probability.
Two documents of one source are paired, and words are moved from one
probability to the other, at random but fair, until one of them is 0 or 1.
The other meets the next document. Each step keeps the source's expected
number of words exactly, so only the very last document of a source can miss
its target.

Documents are paired in buckets of bounded size. What each bucket leaves
undecided, one document, moves up a tree of further buckets until one is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import sequence_rows
from tillroll.llm.columns import unused_names
from tillroll.session import write_intermediate

BUCKET = 512
WORD = r"[^\x20\x09-\x0D]+"
EXACT = 1e-9


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3
) -> DataFrame:
    """Target size of every source: a share of all words by weight, at most ``most_copies`` times its own.

    ``sized`` has ``source`` and ``size``. Sources in code point order, null
    last, take the weights in turn. What a source cannot use is shared out
    again by weight. Returns source, source_size, docs and target.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    placed = sequence_rows(totals, [F.col("source").asc_nulls_last()], name="place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = write_intermediate(
        placed.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int"))), "mix-sources"
    )
    limit = F.col("source_size") * most_copies
    level, full = 0.0, -1
    while True:
        # level: words per unit of weight; it only rises, and so does the number of full sources.
        is_full = F.col("weight") * level > limit
        words, held, free, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight"))),
            F.count(F.when(is_full, 1)),
        ).first()
        if not free or now_full == full:
            break
        level, full = ((words or 0) - (held or 0)) / free, now_full
    return sources.select(
        "source", "source_size", "docs", F.least(F.col("weight") * level, limit.cast("double")).alias("target")
    )


def settle(sizes: list[int], chances: list[float], draws: list[float]) -> list[float]:
    """Round copy probabilities to 0 or 1 in sequence, all but at most one; their sum weighted by size stays."""
    chances, open_at = list(chances), None
    for j, (size, chance) in enumerate(zip(sizes, chances)):
        if size == 0:
            chances[j] = 0.0
        elif EXACT < chance < 1 - EXACT:
            if open_at is None:
                open_at = j
                continue
            i = open_at
            gain = min((1 - chances[i]) * sizes[i], chance * size)
            loss = min(chances[i] * sizes[i], (1 - chance) * size)
            moved = gain if draws[j] * (gain + loss) < loss else -loss
            chances[i] += moved / sizes[i]
            chances[j] -= moved / size
            open_at = next((k for k in (i, j) if EXACT < chances[k] < 1 - EXACT), None)
        if j != open_at:
            chances[j] = float(round(chances[j]))
    return [c if k == open_at else float(round(c)) for k, c in enumerate(chances)]


def _settle_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    # Largest first: what stays open at the end is then mostly a small document. Documents of one size
    # come in an order of their own: if the draws that move words also placed them, some would be favoured.
    rows = rows.sort_values(["size", "place"], ascending=[False, True], kind="stable")
    return rows.assign(chance=settle(rows["size"].tolist(), rows["chance"].tolist(), rows["draw"].tolist()))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``source``, ``size`` (words, zero
    for a null text), ``source_size``, ``target`` (words wanted of the source)
    and ``copies`` (0 to ``most_copies``). Each source's taken words differ
    from its target by less than one document. Documents without words are not
    taken. The result depends on ids, sizes and ``seed`` only, not on how rows
    are partitioned. Other columns are not read.
    """
    sized = write_intermediate(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = write_intermediate(source_targets(sized, weights, most_copies), "mix-targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = lambda use: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(use), "id", "size"), 11) / F.lit(float(1 << 53))
    buckets = F.ceil(F.col("docs") / BUCKET)
    rows = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "id", "source", "size", "source_size", "target",
            F.floor(wanted + EXACT).alias("whole"),
            F.greatest(F.lit(0.0), wanted - F.floor(wanted + EXACT)).alias("chance"),
            draw("place").alias("place"), draw(0).alias("draw"),
            F.pmod(F.xxhash64("id", F.lit(seed)), buckets).alias("bucket"),
        )
    )
    last = targets.agg(F.max(buckets)).first()[0] or 1
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled, level = None, 0
    while True:
        level += 1
        rows = write_intermediate(
            rows.groupBy("source", "bucket").applyInPandas(_settle_bucket, rows.schema), "mix-settled"
        )
        done = rows if last == 1 else rows.where(~undecided)
        settled = done if settled is None else settled.unionByName(done)
        if last == 1:
            break
        rows = rows.where(undecided).withColumns({"bucket": F.floor(F.col("bucket") / BUCKET), "draw": draw(level)})
        last = -(-last // BUCKET)
    # One document per source may be left over: a last draw decides.
    extra = F.when(draw("last") < F.col("chance"), 1).otherwise(0)
    return settled.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).cast("long").alias("copies"),
    )


def take_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, numbered from 1 in ``copy``.

    Options as in ``mix_sources``. Rows that repeat an id share the largest
    number of copies among them. A column of ``docs`` called ``copy`` is replaced.
    """
    taken, times = unused_names(docs, "taken", "times")
    copies = (
        mix_sources(docs, id_column=id_column, **options)
        .groupBy(F.col(id_column).alias(taken)).agg(F.max("copies").cast("int").alias(times))
        .where(F.col(times) > 0)
    )
    return (
        docs.drop("copy").join(copies, docs[id_column].eqNullSafe(F.col(taken)))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(times))))
        .drop(taken, times)
    )
