"""Personal data in texts, and words that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Removing them is not enough if other words still tell who is
meant. For every such entity and every word of the documents that hold it,
counts of documents over the whole corpus say how much of the information that
identifies the entity the word carries: their pointwise mutual information as a
share of what would identify the entity outright. A word reaching the threshold
in enough different surroundings is reported wherever it stands in the documents
that hold the entity, and removed with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import unused_names
from tillroll.session import write_intermediate

EMAIL, IP, CARD, PHONE, TERM = range(5)
KINDS = ("email", "ip", "card", "phone", "term")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_FORM = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_FORM = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_FORM = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD_FORM = re.compile(r"[^\W\d_]{3,}")
NEAR = 80


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from left to right, found from their at signs in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """All entities of a text as (start, kind, end) in order, ends exclusive."""
    found = [(start, EMAIL, end) for start, end in find_emails(text)]
    found += [(m.start(), IP, m.end()) for m in IP_FORM.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for kind, form, least, most in ((CARD, CARD_FORM, 12, 19), (PHONE, PHONE_FORM, 9, 15)):
        for match in form.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == PHONE or passes_luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def words_between(text: str, entities: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """Words that are no part of an entity, in order: start, end, word in lower case."""
    return [
        (word.start(), word.end(), word[0].lower()) for word in WORD_FORM.finditer(text)
        if not any(s < word.end() and word.start() < e for s, _, e in _overlapping(entities, word))
    ]


def surroundings(
    text: str, entities: list[tuple[int, int, int]], words: list[tuple[int, int, str]]
) -> list[tuple[int, int, list[str]]]:
    """Each mention of an entity: hash of the entity, hash of its surroundings, and the words in these."""
    mentions = []
    for start, kind, end in entities:
        low, high = max(0, start - NEAR), end + NEAR
        near = words[bisect_left(words, (low,)) : bisect_left(words, (high,))]
        mentions.append((
            _signed(f"{kind}:{text[start:end].lower()}"), _signed(text[low:start] + "\n" + text[end:high]),
            list({word for _, stop, word in near if stop <= high}),
        ))
    return mentions


def _overlapping(entities: list[tuple[int, int, int]], word: re.Match) -> list[tuple[int, int, int]]:
    after = bisect_left(entities, (word.end(),))
    return entities[max(0, after - 8) : after]


def _signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


SPAN = "struct<start: int, kind: int, end: int>"
MENTION = "struct<entity: long, around: long, near: array<string>>"
PLACE = "struct<start: int, end: int, word: string>"
ROWS_AT_ONCE = 200


def find_in_table(docs: DataFrame) -> DataFrame:
    """Entities per row of ``id`` and ``text``, with a hash of the text; where there are any, also the words."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at : at + ROWS_AT_ONCE] for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            texts = [t or "" for t in batch["text"]]
            base = [find_entities(t) for t in texts]
            words = [words_between(t, found) if found else [] for t, found in zip(texts, base)]
            mentions = [surroundings(*row) for row in zip(texts, base, words)]
            named = lambda names, rows: [[dict(zip(names, x)) for x in row] for row in rows]
            yield pd.DataFrame({
                "id": batch["id"].array, "hash": batch["hash"].array,
                "base": named(("start", "kind", "end"), base),
                "mentions": named(("entity", "around", "near"), mentions),
                "words": named(("start", "end", "word"), words),
            })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("hash"), "text").mapInPandas(
        searched, f"id {kind}, hash long, base array<{SPAN}>, mentions array<{MENTION}>, words array<{PLACE}>"
    )


def disclosing_words(docs: DataFrame, found: DataFrame, threshold: float, least_surroundings: int) -> DataFrame:
    """Words that give away an entity of a document: ``doc`` (id and hash), ``entity``, ``word`` and the share ``disclosed``.

    Entity and word are counted together once per document. A pair needs at
    least ``least_surroundings`` different surroundings of the entity, so copies
    of a text are no evidence: one for each document with both, or those that
    the word itself stands in.
    """
    total = docs.count()
    doc = F.struct("id", "hash").alias("doc")
    mentions = found.select(doc, F.explode("mentions").alias("m")).select("doc", "m.*")
    entities = (
        mentions.groupBy("entity")
        .agg(F.count_distinct("doc").alias("with_entity"), F.count_distinct("around").alias("surroundings"))
        .where((F.col("surroundings") >= least_surroundings) & (F.col("with_entity") < total))
        .drop("surroundings")
    )
    holders = write_intermediate(
        mentions.join(entities, "entity").groupBy("doc", "entity", "with_entity").agg(F.min("around").alias("around")),
        "entity-holders",
    )
    # No word is with an entity more often than the entity occurs. A word in more documents than this misses the threshold.
    most = lambda with_entity: F.lit(float(total) ** (1 - threshold) * (1 + 1e-9)) * F.pow(with_entity, F.lit(threshold))
    largest = holders.agg(F.max("with_entity")).first()[0] or 0
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    rare = write_intermediate(
        docs.where(F.lit(largest > 0)).select(words).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
        .where(F.col("with_word") <= most(F.lit(largest))),
        "rare-words",
    )
    said = write_intermediate(
        found.select(doc, "words").join(holders.select("doc").distinct(), "doc", "left_semi")
        .select("doc", F.explode(F.array_distinct("words.word")).alias("word")),
        "words-with-entities",
    )
    together = write_intermediate(
        said.join(rare, "word").join(holders, "doc").where(F.col("with_word") <= most(F.col("with_entity"))),
        "words-and-entities",
    )
    near = (
        mentions.select("entity", "around", F.explode("near").alias("word"))
        .groupBy("entity", "word").agg(F.count_distinct("around").alias("near"))
        .where(F.col("near") >= least_surroundings)
    )
    shared = F.log(F.col("together") * F.lit(float(total)) / (F.col("with_entity") * F.col("with_word")))
    pairs = (
        together.groupBy("entity", "word", "with_entity", "with_word")
        .agg(F.count_distinct("doc").alias("together"), F.count_distinct("around").alias("surroundings"))
        .join(near, ["entity", "word"], "left")
        .where((F.col("surroundings") >= least_surroundings) | F.col("near").isNotNull())
        .select("entity", "word", (shared / F.log(F.lit(float(total)) / F.col("with_entity"))).alias("disclosed"))
        .where(F.col("disclosed") >= threshold)
    )
    return together.select("doc", "entity", "word").distinct().join(pairs, ["entity", "word"])


def private_spans(
    docs: DataFrame,
    threshold: float = 0.8,
    least_surroundings: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Spans of personal data and of words that disclose it.

    Returns one row per input row: the id, ``hash`` of the text, and two sorted
    arrays of (start, kind, end) in code points, ``base`` with the entities and
    ``spans`` with the disclosing words as well; kinds are numbered as in
    ``KINDS``. Spans of different kinds may overlap. Null and empty texts have
    none. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = write_intermediate(find_in_table(docs), "private-spans")
    disclosing = disclosing_words(docs, found, threshold, least_surroundings).select("doc", "word").distinct()
    disclosing = write_intermediate(disclosing, "disclosing-words")
    terms = (
        found.select(F.struct("id", "hash").alias("doc"), "words")
        .join(disclosing.select("doc").distinct(), "doc", "left_semi")
        .select("doc", F.explode("words").alias("w")).select("doc", "w.*")
        .join(disclosing, ["doc", "word"])
        .groupBy(F.col("doc.id").alias("_id"), F.col("doc.hash").alias("_hash"))
        .agg(F.collect_set(F.struct("start", F.lit(TERM).alias("kind"), "end")).alias("terms"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("hash").eqNullSafe(F.col("_hash"))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(terms, same, "left").select(
        F.col("id").alias(id_column), "hash", "base",
        F.array_sort(F.concat("base", F.coalesce(F.col("terms").cast(f"array<{SPAN}>"), none))).alias("spans"),
    )


def spans_as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def redact(text: str | None, spans: list) -> str | None:
    """Text with entities replaced by their kind in brackets and disclosing words removed."""
    if text is None:
        return None
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], "" if kind == TERM else f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents with personal data replaced and disclosing words removed; options as in ``private_spans``."""
    spans = private_spans(docs, id_column=id_column, text_column=text_column, **options)
    of, hashed, marked = unused_names(docs, "span_id", "span_hash", "spans")
    spans = spans.where(F.size("spans") > 0).select(
        F.col(id_column).alias(of), F.col("hash").alias(hashed), F.col("spans").alias(marked)
    ).dropDuplicates([of, hashed])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None else redact(t, [(x["start"], x["kind"], x["end"]) for x in s]) for t, s in zip(texts, found)
        ], dtype=object)

    same = docs[id_column].eqNullSafe(F.col(of)) & (F.xxhash64(docs[text_column]) == F.col(hashed))
    return docs.join(spans, same, "left").withColumn(
        text_column, cleaned(F.col(text_column), F.col(marked))
    ).select(*docs.columns)
