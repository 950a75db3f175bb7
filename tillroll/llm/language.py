"""Language identification with error-correcting output codes.

Every language gets a codeword, and one binary classifier per code bit tells
from a text's letters whether that bit is set. The languages of a text are
then ranked by how badly the classifiers' votes fit each codeword, with
reliable classifiers weighing more; single wrong votes are corrected by the
distance between codewords. A text whose two best languages fit almost alike
is flagged as ambiguous.

The classifiers are naive Bayes over hashed three-byte sequences of the
lower-cased text, so a whole text costs one table look-up per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 14
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
PIECE = 1 << 20


def sequence_codes(text: str) -> np.ndarray:
    """Hashed code of every three-byte sequence, digits and repeated white space left out."""
    raw = np.frombuffer((" " + " ".join(regex.sub(r"[\W\d_]+", " ", text).lower().split()) + " ").encode("utf-8", "replace"), np.uint8)
    wide = raw.astype(np.uint32)
    if len(wide) < 3:
        return np.empty(0, np.uint32)
    return ((wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA77 + wide[2:] * 0xC2B2AE3D) >> np.uint32(18)) % BUCKETS


def codewords(languages: int, bits: int, seed: int = 3) -> np.ndarray:
    """Codewords as rows of -1 and 1: of many random codes, the one whose closest rows are furthest apart.

    A bit that is the same for all languages teaches nothing and is never used.
    """
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(500):
        code = np.where(random.random((languages, bits)) < 0.5, -1, 1)
        level = np.abs(code.sum(0)) == languages
        code[0, level] *= -1
        between = (bits - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if between.min() > apart:
            best, apart = code, between.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the classifiers' weight table, and each classifier's reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def votes(self, text: str) -> np.ndarray:
        """Vote of each classifier between -1 and 1: its mean evidence over the whole text."""
        codes = sequence_codes(text)
        total = sum(self.weights[codes[i : i + PIECE]].sum(0, dtype=float) for i in range(0, len(codes), PIECE))
        return np.tanh(4 * total / max(len(codes), 1))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the runner-up fits almost as well; ``und`` for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        losses = np.exp(-self.code * self.votes(text)) @ self.trust
        fit = np.exp(-8 * (losses - losses.min()))
        order = np.argsort(losses, kind="stable")
        score = float(fit[order[0]] / fit.sum())
        return self.languages[order[0]], score, len(order) > 1 and bool(fit[order[1]] > 0.8)


def code_length(languages: int) -> int:
    """Bits of a codeword; enough for any two to differ in five, so that two wrong votes can be corrected."""
    return 15 if languages <= 8 else 5 + 5 * (languages - 1).bit_length()


def fit_languages(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit one classifier per code bit; with a single language, that one is always predicted."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    number, bits = {language: i for i, language in enumerate(languages)}, code_length(len(languages))
    shares = np.zeros((len(languages), BUCKETS))
    for text, label in zip(texts, labels):
        codes = sequence_codes(text)
        if len(codes):
            shares[number[label]] += np.bincount(codes, minlength=BUCKETS) / len(codes)
    shares = shares / np.maximum(shares.sum(1, keepdims=True), 1e-9) + 0.1 / BUCKETS
    code = codewords(len(languages), bits)
    sides = [[shares[code[:, b] == side].mean(0) for b in range(bits)] for side in (1, -1)]
    weights = np.log(np.array(sides[0]) / np.array(sides[1])).T.astype(np.float32)
    plain = LanguageModel(languages, code, weights, np.full(bits, 1 / bits))
    right = [np.sign(plain.votes(t)) == code[number[y]] for t, y in zip(texts, labels)]
    trust = np.clip(np.mean(right, axis=0) - 0.5, 0.01, None)
    return LanguageModel(languages, code, weights, trust / trust.sum())


def fit_from_table(
    docs: DataFrame,
    per_language: int = 400,
    most_documents: int = 80_000,
    longest: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit to a bounded sample of labelled documents.

    About ``per_language`` documents of every language, chosen by a hash of
    their ids, or fewer of each where there are so many languages that the
    sample would exceed ``most_documents``; documents longer than
    ``longest`` characters, without letters or without a language are not
    learned from.
    """
    known = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where(F.col("lang").isNotNull() & (F.length("text") <= longest) & F.col("text").rlike(r"\p{L}"))
    rank = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)), F.min(rank)).collect()
    if not counts:
        return fit_languages([], [])
    # Hash values are uniform, so a share holds about as many documents as wanted, at any table size; one at least.
    wanted = min(per_language, max(1, most_documents // len(counts)))
    shares = F.create_map(*[F.lit(x) for lang, count, least in counts for x in (lang, max(least, wanted / count))])
    chosen = rank <= shares[F.col("lang")]
    rows = known.where(chosen).select("id", "text", "lang").toPandas().sort_values(["id", "text"], kind="stable")
    return fit_languages(rows["text"].tolist(), rows["lang"].tolist())


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column."""
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]

    @F.pandas_udf(StructType(fields))
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=[f.name for f in fields])

    return identified(text)
