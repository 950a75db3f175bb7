"""Documents that hold passages of a benchmark, found by spaced-seed hashing.

A spaced seed is a fixed mask over neighbouring words; only the words under a 1
are hashed, so a passage is still found when words under a 0 were replaced.
Every position of every document is looked up among the hashes of the
benchmark. Around each hit both texts are laid side by side and compared word
by word: a passage counts as leaked when enough words agree at their places in
a stretch that contains the hit.

All steps are DataFrame operations. What is looked up are only the hashes and
places of the benchmark's seeds, all of one small size, so their number bounds
what is broadcast. Then the documents are neither shuffled nor sorted. A larger
benchmark is joined by shuffling hashes and places, without any words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import unused_names
from tillroll.session import write_intermediate

MASKS = ("11011011", "1110010011")
BROADCAST_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _seeds(words: str, at: Column, masks: tuple[str, ...]) -> Column:
    """Hashes of the masks laid on at position ``at``; null where a mask runs over the end."""
    hashed = []
    for number, mask in enumerate(masks):
        under = [F.get(F.col(words), at + i) for i, bit in enumerate(mask) if bit == "1"]
        hashed.append(F.when(at + len(mask) <= F.size(words), F.xxhash64(F.lit(number), *under)))
    return F.array(*hashed)


def _seeded(texts: DataFrame, words: str, masks: tuple[str, ...], at: str) -> DataFrame:
    places = F.sequence(F.lit(0), F.size(words) - min(map(len, masks)))
    placed = texts.where(F.size(words) >= min(map(len, masks))).withColumn(at, F.explode(places))
    return placed.withColumn("_seed", F.explode(_seeds(words, F.col(at), masks))).where(F.col("_seed").isNotNull())


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    stretch: int = 13,
    agreement: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items that each document holds, whole or in part.

    Returns one row per document and item: both ids, ``first_word`` and
    ``last_word`` (places in the document of the outermost seeds that were
    confirmed) and ``hits``. An item is leaked if, in ``stretch`` neighbouring
    words around a hit (all of a shorter item), at least the share
    ``agreement`` agree. Items with fewer words than the shortest mask, null
    and empty texts match nothing. Repeated rows count once. Other columns are
    not read.
    """
    span, reach = min(map(len, masks)), max(map(len, masks)) + stretch
    items = write_intermediate(
        benchmark.select(F.col(item_column).alias("_item"), words_of(F.col(item_text_column)).alias("_theirs"))
        .where(F.size("_theirs") >= span).distinct()
        .withColumn("_key", F.xxhash64("_item", "_theirs")),
        "benchmark-items",
    )
    seeds = write_intermediate(_seeded(items, "_theirs", masks, "_there").select("_seed", "_key", "_there"), "benchmark-seeds")
    words = docs.select(F.col(id_column).alias("_doc"), words_of(F.col(text_column)).alias("_ours"))
    placed = _seeded(words, "_ours", masks, "_here")
    if seeds.count() <= BROADCAST_SEEDS:
        hits = placed.join(F.broadcast(seeds), "_seed")
    else:
        found = placed.select("_seed", "_doc", "_here").join(seeds, "_seed").withColumnRenamed("_doc", "_of")
        found = write_intermediate(found.drop("_seed"), "benchmark-places")
        hits = found.join(words, F.col("_of").eqNullSafe(F.col("_doc"))).where(F.col("_here") < F.size("_ours"))

    # Only the words that a comparison can need travel on, not the whole document or item.
    left = F.least("_here", "_there", F.lit(stretch - 1))
    near = lambda text, at: F.slice(text, F.col(at) - F.col("_left") + 1, F.col("_left") + reach)
    hits = hits.withColumn("_left", left).select("_doc", "_key", "_here", "_there", "_left", near("_ours", "_here").alias("_ours"))
    hits = write_intermediate(hits, "benchmark-hits").join(items, "_key").select(
        "_doc", "_item", "_here", "_left", "_ours",
        F.least(F.lit(stretch), F.size("_theirs")).alias("_width"), near("_theirs", "_there").alias("_theirs"),
    )
    same = hits.withColumn("_same", F.zip_with("_ours", "_theirs", lambda a, b: F.coalesce(a == b, F.lit(False))))
    starts = F.sequence(F.greatest(F.lit(0), F.col("_left") + span - F.col("_width")), F.col("_left"))
    agreeing = lambda start: F.size(F.filter(F.slice("_same", start + 1, F.col("_width")), lambda x: x))
    confirmed = same.where(
        F.exists(starts, lambda start: agreeing(start) >= F.ceil(F.col("_width") * F.lit(agreement)))
    )
    return confirmed.groupBy(F.col("_doc").alias(id_column), F.col("_item").alias(item_column)).agg(
        F.min("_here").alias("first_word"), F.max("_here").alias("last_word"), F.count(F.lit(1)).alias("hits")
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no passage of the benchmark, unchanged; options as in ``leaked_passages``."""
    leaks = leaked_passages(docs, benchmark, id_column=id_column, **options)
    (leaking,) = unused_names(docs, "leaking")
    ids = write_intermediate(leaks.select(F.col(id_column).alias(leaking)).distinct(), "leaking")
    return docs.join(ids, docs[id_column].eqNullSafe(F.col(leaking)), "left_anti")
