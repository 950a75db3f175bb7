"""Hard negatives against brute force over small built vectors."""

import random
from math import floor, inf, nan

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, anchor string"


def brute_force(rows, is_anchor):
    quantised = [(i, [floor(256 * x) for x in v], label) for i, v, label in rows]
    found = []
    for a, v, label in quantised:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, w, other in quantised if i != a and len(w) == len(v))
            for score, positive, same in [s for s in scored if s[2]][:5]:
                window = [(i, -s) for s, i, same in scored if not same and -30 * score <= -100 * s <= -90 * score][:10]
                found += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


def mined(spark, rows, is_anchor):
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine_negatives(frame, is_anchor).collect())


def clustered(count, seed, length=24):
    generator = np.random.default_rng(seed)
    centres = generator.normal(size=(6, length))
    return [(i, (centres[i % 6] + generator.normal(size=length)).tolist(), int(generator.integers(3))) for i in range(count)]


def test_matches_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "PILOT_SHARE", 4)
    rows = clustered(300, 1)
    # Equal vectors, so that many scores tie; very large components; and other lengths.
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)] + [(400 + i, [2.0**19 * i] * 24, i % 3) for i in range(1, 4)]
    rows += [(410, [1.0, 2.0], 0), (411, [1.5, 1.0], 0), (412, [0.5, 0.5], 1), (420, [0.0] * 24, 0)]
    odd = [(500, None, 0), (510, [nan] * 24, 0), (520, [inf] * 24, 0), (530, [None] * 24, 0), (540, rows[0][1], None), (None, rows[0][1], 0), (550, [1e300] * 24, 0)]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert mined(spark, rows + odd, F.col("vec_id") % 10 == 0) == expected


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.5, 0.5], 2)]
    assert mined(spark, rows, F.col("vec_id") == 0) == [(0, 1, 1, 2, 65536, 32768)]
    assert mined(spark, rows[:1], F.col("vec_id") == 0) == []
    assert mined(spark, [], F.col("vec_id") == 0) == []


def test_no_pair_that_reaches_its_threshold_is_given_up():
    generator = np.random.default_rng(3)
    random.seed(3)
    for _ in range(50):
        length = random.choice([1, 15, 16, 17, 40])
        scale = 10.0 ** -np.arange(length)
        anchors = (generator.normal(size=(5, length)) * scale * 1000).astype(np.int64)
        rows = (generator.normal(size=(80, length)) * scale * 1000).astype(np.int64)
        exact = anchors @ rows.T
        least = np.quantile(exact, random.random(), axis=1).astype(np.int64)
        left, scores = hard_negatives.scores_above(anchors, rows, least)
        assert (scores == exact[:, left]).all()
        assert set(np.flatnonzero((exact >= least[:, None]).any(axis=0))) <= set(left)
