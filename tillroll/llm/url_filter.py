"""Allowing and blocking web addresses by a sorted array of digests.

Rules name a host and the beginning of a path, such as ``example.org/blog/``,
and hold for the host and all of its subdomains. Their 64-bit hashes are
written as one sorted array, with the rules themselves beside it. Spark copies
the files to every executor, whose Python workers map them into memory, so
only the pages that searches touch are loaded, once per machine.

An address is cut into every host and path beginning that a rule could have;
all hashes of a batch are found by one vectorised binary search. A hit counts
only if the stored rule equals the text looked up, so two texts with the same
hash are never confused.
"""

from __future__ import annotations

import hashlib
import mmap
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, new_run_id

MOST_RULES = 1_000_000
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """Host of an address, A to Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of an address without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def index_files(rules: list[tuple[str, str]]) -> tuple[bytes, bytes]:
    """Contents of the two index files of rules and their verdicts: sorted digests, and texts.

    The first file holds the number of rules, the distinct path lengths, and per
    rule its digest, the offset of its text in the second file, and its verdict.
    """
    found = sorted((xxhash.xxh64_intdigest(rule.encode()), rule.encode(), verdict) for rule, verdict in rules)
    lengths = sorted({len(rule) - rule.find(b"/") for _, rule, _ in found})
    ends = np.cumsum([0, *(len(rule) for _, rule, _ in found)]).astype(np.uint64)
    table = np.concatenate([
        np.array([len(found), len(lengths), *lengths], np.uint64),
        np.array([digest for digest, _, _ in found], np.uint64), ends,
        np.array([verdict == BLOCK for _, _, verdict in found], np.uint64),
    ])
    texts = b"".join(rule for _, rule, _ in found)
    return table.tobytes(), texts


def _ship(spark: SparkSession, contents: tuple[bytes, bytes]) -> list[str]:
    """Write files to the shared folder and have Spark copy them to every executor; returns their names."""
    names = []
    for content in contents:
        name = f"url-rules-{hashlib.sha256(content).hexdigest()}"
        if not any(known.endswith(name) for known in spark.sparkContext.listFiles):
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/url-rules/{new_run_id()}/{name}")
            out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
            out.write(bytearray(content))
            out.close()
            spark.sparkContext.addFile(path.toString())
        names.append(name)
    return names


class DigestIndex:
    """Rules read from the two index files through memory maps."""

    def __init__(self, digests: str, texts: str):
        table = np.memmap(digests, np.uint64, "r")
        count, lengths = int(table[0]), int(table[1])
        self.path_lengths = table[2 : 2 + lengths].tolist()
        rest = table[2 + lengths :]
        self.digests, self.ends, self.blocks = rest[:count], rest[count : 2 * count + 1], rest[2 * count + 1 :]
        with open(texts, "rb") as file:
            self.texts = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if count else b""

    def _keys(self, host: str, path: str) -> list[bytes]:
        """Rules that would fit an address, longest first."""
        labels, raw = host.encode("utf-8", "replace").split(b"."), path.encode("utf-8", "replace")
        hosts = [b".".join(labels[i:]) for i in range(len(labels))]
        keys = [h + raw[:n] for h in hosts for n in self.path_lengths if n <= len(raw) and raw[:1] == b"/"]
        characters = lambda key: len(key) if key.isascii() else len(key.decode("utf-8", "ignore"))
        return sorted(keys, key=characters, reverse=True)

    def look_up(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str]]:
        """Longest fitting rule and verdict per address; addresses without a rule are allowed."""
        found: list[tuple[str | None, str]] = [(None, ALLOW)] * len(hosts)
        keys = [(row, key) for row, (h, p) in enumerate(zip(hosts, paths)) for key in self._keys(h, p)]
        if not keys or not len(self.digests):
            return found
        wanted = np.fromiter((xxhash.xxh64_intdigest(key) for _, key in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)
        for hit in hits[::-1].tolist():  # backwards, so that the longest rule is written last
            (row, key), place = keys[hit], int(at[hit])
            while place < len(self.digests) and self.digests[place] == wanted[hit]:
                if self.texts[int(self.ends[place]) : int(self.ends[place + 1])] == key:
                    found[row] = key.decode("utf-8", "replace"), BLOCK if self.blocks[place] else ALLOW
                    break
                place += 1
        return found


def filter_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``rules`` has ``rule`` (host, slash and the beginning of a path) and
    ``verdict`` (``allow`` or ``block``); a rule listed twice with different
    verdicts blocks. Returns one row per page: the id, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``. Addresses without a rule are
    allowed. A rule without a slash is an error, null rules are left out. Null
    addresses and those without ``://`` have no host and fit no rule. Length is counted in characters; of two fitting rules of equal length, the
    one with the longer host wins. Other columns are not read.

    The rules pass through Spark's driver to every executor's disk. Lists of
    more than ``MOST_RULES`` entries are joined by Spark instead.
    """
    if lame := rules.where(~F.col("rule").contains("/")).select("rule").first():
        raise ValueError(f"rule {lame['rule']!r} has no slash after its host")
    listed = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    addresses = pages.select(
        F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    sample = listed.limit(MOST_RULES + 1).toPandas()
    if len(sample) > MOST_RULES:
        return _joined(addresses, listed).withColumnRenamed("id", id_column)

    names = _ship(pages.sparkSession, index_files(list(sample.itertuples(index=False, name=None))))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = DigestIndex(*(SparkFiles.get(name) for name in names))
        for batch in batches:
            found = index.look_up(batch["host"].tolist(), batch["path"].tolist())
            yield batch.assign(rule=[rule for rule, _ in found], verdict=[verdict for _, verdict in found])

    kind = addresses.schema["id"].dataType.simpleString()
    schema = f"id {kind}, host string, path string, rule string, verdict string"
    return addresses.mapInPandas(judged, schema).withColumnRenamed("id", id_column)


def _joined(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The same result for lists too long to ship: possible rules of each distinct address joined to the list."""
    distinct = addresses.select("host", "path").distinct()
    lengths = [r[0] for r in rules.select(F.length(F.regexp_extract("rule", "(?s)/.*", 0))).distinct().collect()]
    labels = F.split("host", re.escape("."))
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda p: p.startswith("/"))
    keys = (
        distinct.withColumn("_host", F.explode(hosts)).withColumn("_path", F.explode(begins))
        .withColumn("_key", F.concat("_host", "_path"))
    )
    rank = F.struct(F.length("rule"), F.length("_host"))
    best = keys.join(rules, F.col("_key") == F.col("rule")).groupBy("host", "path").agg(
        F.max_by("rule", rank).alias("rule"), F.max_by("verdict", rank).alias("verdict")
    )
    return addresses.join(best, ["host", "path"], "left").select(
        "id", "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    )
