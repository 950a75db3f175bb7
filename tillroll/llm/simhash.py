"""Near-duplicate documents by SimHash, searched through an anchor-point covering.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. To find all pairs within a few differing bits without comparing
all pairs, the fingerprint is cut into blocks: two fingerprints that differ in
d bits differ in at most d // 3 bits of one of three blocks. Every block has
a covering code as its anchors, the 15-bit Hamming code with the remaining
bits kept as they are: each block value lies within one bit of an anchor.

A fingerprint lives at the anchor nearest to it and looks for partners at the
anchors nearest to each point within the block's threshold. All of these lie
within covering radius plus threshold, and two close fingerprints always meet
at one of them, where the full distance is checked. Equal fingerprints are one
entry, so a text copied a million times is compared once.

Three blocks have few points to look at, but with many fingerprints every
anchor gets crowded. From some millions on, two longer blocks with more points
cost less. Both find the same pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tillroll.llm.components import connected_components
from tillroll.llm.columns import unused_names
from tillroll.session import write_intermediate

HASH_SEED = 42
CODE_BITS = 15
BITS = 64


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; zero for a text without words.

    Letters A to Z are lower-cased, words are split at ASCII white space, and a
    text shorter than one shingle is hashed as a whole.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), 1 << 16):
        hashes = np.array(
            [digest(line[s:e], HASH_SEED) for s, e in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])],
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(first), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return hashed(text)


def _nearest_codewords() -> np.ndarray:
    """For each 15-bit value, the codeword of the Hamming code within one bit of it."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def blocks_of(parts: int) -> list[tuple[int, int]]:
    """Shift and width of each of ``parts`` blocks of a fingerprint."""
    edges = [BITS * part // parts for part in range(parts + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def search_cost(count: int, max_bits: int, parts: int) -> float:
    """Expected look-ups and comparisons per fingerprint among ``count`` of them."""
    around = lambda width: sum(comb(width, flips) for flips in range(max_bits // parts + 1))
    crowd = lambda width: count * (CODE_BITS + 1) / 2**width
    return sum(around(width) * (1 + crowd(width)) for _, width in blocks_of(parts))


def anchors(prints: np.ndarray, threshold: int, parts: int) -> list[np.ndarray]:
    """Anchors nearest to each point within ``threshold`` bits of each block, per fingerprint."""
    nearest, low = _nearest_codewords(), (1 << CODE_BITS) - 1
    found = []
    for number, (shift, width) in enumerate(blocks_of(parts)):
        value = (prints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        flips = [sum(1 << b for b in c) for k in range(threshold + 1) for c in combinations(range(width), k)]
        points = value[:, None] ^ np.array(flips, np.int64)[None, :]
        found.append((number << 32) | (points & ~low) | nearest[points & low])
    return [np.unique(row) for row in np.concatenate(found, axis=1)]


def _anchor_column(print_column: str, threshold: int, parts: int) -> Column:
    @F.pandas_udf(ArrayType(LongType()))
    def placed(prints: pd.Series) -> pd.Series:
        values = prints.to_numpy(np.int64).view(np.uint64)
        found = [row for i in range(0, len(values), 2000) for row in anchors(values[i : i + 2000], threshold, parts)]
        return pd.Series(found, dtype=object)

    return F.explode(placed(F.col(print_column)))


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``id`` and ``print``, both
    long. A pair may come more than once.

    Each fingerprint has dozens of anchors, which Spark does not foresee when it
    estimates the size of a side; so the join is told to shuffle both, and neither
    is broadcast.
    """
    count = prints.count()
    parts = min((3, 2), key=lambda parts: search_cost(count, max_bits, parts))
    home = prints.select(F.col("id").alias("a"), F.col("print").alias("pa"), _anchor_column("print", 0, parts).alias("at"))
    seek = prints.select(
        F.col("id").alias("b"), F.col("print").alias("pb"),
        _anchor_column("print", max_bits // parts, parts).alias("anchor"),
    )
    near = F.bit_count(F.col("pa").bitwiseXOR(F.col("pb"))) <= max_bits
    return home.join(seek.hint("merge"), (F.col("at") == F.col("anchor")) & (F.col("pa") < F.col("pb")) & near).select("a", "b")


def simhash_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: the id, ``print`` (long) and
    ``component_id``, the smallest id reachable through fingerprints that
    differ in at most ``max_bits`` bits. Null, empty and blank texts have
    fingerprint zero and form one group; a null id is never a group's name
    unless its group has no other. Other columns are not read.

    Both sides of the last join grow with the documents, and their compressed
    files look small to Spark; so it is told to shuffle them, not to broadcast one.
    """
    hashed = write_intermediate(
        docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("print")),
        "simhash",
    )
    prints = write_intermediate(hashed.groupBy("print").agg(F.min("id").alias("id")), "simhash-distinct")
    links = close_fingerprints(prints.where(F.col("id").isNotNull()), max_bits)
    groups = connected_components(links)
    named = prints.join(groups, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(named.hint("merge"), "print").select(F.col("id").alias(id_column), "print", "component_id")


def keep_first_of_group(
    docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without near duplicates: the smallest id of every group stays, unchanged.

    The ids that stay are as many as the documents, so they are shuffled and never broadcast.
    """
    groups = simhash_groups(docs, shingle_words, max_bits, id_column, text_column)
    (first,) = unused_names(docs, "kept")
    kept = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias(first)).distinct()
    return docs.join(kept.hint("shuffle_hash"), docs[id_column].eqNullSafe(F.col(first)), "left_semi")
