"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is measured on the line and
on its two neighbours: its length, its shares of capitals, digits, punctuation
and symbols, its word length, and how many of its words are different ones.
Neighbouring lines also tend to have the same label, by a learned strength.
Forward and backward messages along the document give each line's probability
of being good, and their mean weighted by line length is the document's score.

The model is fitted on the driver to a sample whose size is a parameter; it
has some thirty numbers and travels inside the scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
MEASURES = 9


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL)
    kinds[128:] = LETTER
    for kind, members in ((LETTER, b"abcdefghijklmnopqrstuvwxyz"), (CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          (DIGIT, b"0123456789"), (SPACE, b" \t\n\r\x0b\x0c"), (PUNCTUATION, b".,;:!?'\"()-")):
        kinds[list(members)] = kind
    return kinds


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line and of its neighbours, and the line lengths in bytes; lines without words are left out."""
    raw = (text or "").encode("utf-8", "replace")
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    if not lines:
        return np.empty((0, 3 * MEASURES)), np.empty(0)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    kinds = _byte_kinds()[np.frombuffer(b"".join(lines), np.uint8)]
    where = np.repeat(np.arange(len(lines)), lengths)
    shares = np.bincount(where * 6 + kinds, minlength=6 * len(lines)).reshape(-1, 6) / lengths[:, None]
    words = [line.split() for line in lines]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    different = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    own = np.column_stack([
        np.log1p(lengths), shares[:, CAPITAL], shares[:, DIGIT], shares[:, SPACE], shares[:, PUNCTUATION],
        shares[:, SYMBOL], different / counts, np.minimum(lengths / counts, 40.0), np.log1p(counts),
    ])
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.hstack([own, before, after]), lengths


def _passed_on(odds: float, bond: float) -> float:
    """Log-odds that a line with log-odds ``odds`` hands to its neighbour."""
    odds = max(-500.0, min(500.0, odds))
    return log(exp(odds + bond) + 1) - log(exp(odds) + exp(bond))


def chain_messages(unary: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of one document, as log-odds arriving at each line."""
    odds = unary.tolist()
    forward, backward = [0.0] * len(odds), [0.0] * len(odds)
    for i in range(1, len(odds)):
        forward[i] = _passed_on(forward[i - 1] + odds[i - 1], bond)
    for i in range(len(odds) - 2, -1, -1):
        backward[i] = _passed_on(backward[i + 1] + odds[i + 1], bond)
    return np.array(forward), np.array(backward)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass(frozen=True)
class LineModel:
    """Weights of the measures, their centre and spread, a bias, and the bond between neighbours."""

    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    bond: float

    def unary(self, measures: np.ndarray) -> np.ndarray:
        return ((measures - self.centre) / self.spread) @ self.weights + self.bias

    def score(self, text: str | None) -> float:
        """Share of the text, by length, in good lines; a text without words gets the bias alone."""
        measures, lengths = line_measures(text)
        if not len(lengths):
            return float(_chance(np.array(self.bias)))
        unary = self.unary(measures)
        forward, backward = chain_messages(unary, self.bond)
        return float(np.average(_chance(unary + forward + backward), weights=lengths))


def fit_lines(texts: list[str], labels: list[int], steps: int = 60, rate: float = 0.15, prior: float = 0.02) -> LineModel:
    """Fit by gradient ascent on the likelihood when each line carries its document's label.

    ``prior`` pulls weights and bond towards zero. Without texts of both labels
    the model gives every text the same score: the mean label, or one half.
    """
    parts = [(m, y) for m, y in ((line_measures(t)[0], y) for t, y in zip(texts, labels)) if len(m)]
    seen = {y for _, y in parts}
    if len(seen) < 2:
        bias = 0.0 if not seen else 4.0 if seen == {1} else -4.0
        return LineModel(np.zeros(3 * MEASURES), np.zeros(3 * MEASURES), np.ones(3 * MEASURES), bias, 0.0)
    every = np.vstack([m for m, _ in parts])
    centre, spread = every.mean(0), every.std(0) + 1e-6
    every = (every - centre) / spread
    ends = np.cumsum([len(m) for m, _ in parts])
    starts = ends - [len(m) for m, _ in parts]
    sizes = ends - starts
    good = np.repeat([float(y) for _, y in parts], sizes)
    share = np.repeat(1 / sizes, sizes) / len(parts)  # every document counts alike
    inner = np.setdiff1d(np.arange(len(every)), ends - 1)
    values, moment, power = np.zeros(every.shape[1] + 2), 0.0, 0.0
    for step in range(1, steps + 1):
        bias, bond = values[-2], values[-1]
        unary = every @ values[:-2] + bias
        messages = [chain_messages(unary[s:e], bond) for s, e in zip(starts, ends)]
        forward, backward = (np.concatenate(side) for side in zip(*messages))
        left = share * (good - _chance(unary + forward + backward))
        u, v = unary[inner] + forward[inner], unary[inner + 1] + backward[inner + 1]
        same = _chance(bond + np.logaddexp(u + v, 0) - np.logaddexp(u, v))
        slope = np.concatenate([left @ every, [left.sum(), (share[inner] * (1 - same)).sum()]]) - prior * values
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        values = values + rate * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        values[-1] = max(values[-1], 0.0)
    return LineModel(values[:-2], centre, spread, float(values[-2]), float(values[-1]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1200,
    longest: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LineModel:
    """Fit to at most ``per_label`` documents of each label (0 or 1) that have at most ``longest`` characters.

    The sample is fixed by a hash of the ids. Other and null labels and ids
    without a document are ignored.
    """
    chosen = [
        labels.where(F.col(label_column) == y).select(F.col(id_column).alias("_id"), F.lit(y).alias("_label"))
        .distinct().orderBy(F.xxhash64("_id"), "_id").limit(per_label)
        for y in (0, 1)
    ]
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    sample = (
        texts.where(F.length("_text") <= longest)
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id")
        .select("_id", "_text", "_label").toPandas()
        .sort_values(["_id", "_text"], kind="stable")
    )
    return fit_lines(sample["_text"].tolist(), sample["_label"].tolist())


def quality_score(text: Column, model: LineModel) -> Column:
    """Score from 0 (bad) to 1 (good) of a text column; null counts as an empty text."""

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return scored(text)
