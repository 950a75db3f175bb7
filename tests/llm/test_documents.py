"""Operators on documents against brute force over small built texts. All texts are made up."""

import random
import re
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, line_dedup, mixing, simhash
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, run string"


def words(count, seed):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(count))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "kept") for i, t in texts], SCHEMA)


def test_components_match_union_find_on_chains_stars_and_loops(spark):
    random.seed(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    edges += [(random.randrange(400, 500), random.randrange(400, 500)) for _ in range(60)]
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {v: find(v) for v in root if any(v in e and e[0] != e[1] for e in edges)}


def plain_fingerprint(text):
    tokens = text.lower().split()
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "a b c", "Rain fell  on\tthe Town and the town fell asleep", words(300, 5)])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("parts", [2, 3])
def test_anchor_covering_finds_every_close_pair(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "search_cost", lambda count, max_bits, tried: tried != parts)
    random.seed(2)
    prints = [random.getrandbits(64) for _ in range(60)]
    for value in prints[:40]:
        for flips in range(1, 7):
            prints.append(value ^ sum(1 << b for b in random.sample(range(64), flips)))
    prints = sorted(set(prints))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    found = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, print long"), 4)
    expected = {(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4}
    assert {tuple(sorted(r)) for r in found.collect()} == expected and len(expected) > 100


def test_comparisons_grow_slower_than_the_square():
    cost = lambda count: min(count * simhash.search_cost(count, 4, parts) for parts in (2, 3))
    assert all(cost(10 * count) < 50 * cost(count) for count in (10**5, 10**6, 10**7, 10**8))


def test_no_side_of_the_fingerprint_search_is_broadcast(spark):
    prints = spark.range(10).select("id", F.xxhash64("id").alias("print"))
    plan = simhash.close_fingerprints(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_table_as_long_as_the_documents_is_broadcast(spark):
    docs = table(spark, [(seed, words(20, seed)) for seed in range(30)])
    # Alone, the fingerprints are in small files, which Spark would broadcast.
    for found, join in (
        (simhash.simhash_groups(docs, 4, 4), "SortMergeJoin [print"),
        (simhash.keep_first_of_group(docs, 4, 4), "ShuffledHashJoin [coalesce(doc_id"),
    ):
        assert found.count() == 30
        assert join in found._jdf.queryExecution().executedPlan().toString()


def test_groups_of_copies_blank_and_null_texts(spark):
    long = words(400, 7)
    docs = table(spark, [(5, long), (3, long.upper()), (9, None), (8, ""), (7, " \n"), (1, words(50, 8)), (1, words(50, 8))])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs, 4, 4).collect()}
    assert groups == {5: 3, 3: 3, 9: 7, 8: 7, 7: 7, 1: 1}
    kept = simhash.keep_first_of_group(docs, 4, 4)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 7}
    assert simhash.simhash_groups(docs.limit(0), 4, 4).count() == 0


def plain_line_dedup(docs, least):
    """Every line compared with all earlier ones, and each match extended line by line."""
    texts = {doc_id: text.split("\n") for doc_id, text in docs}
    places = [(d, [i for i, line in enumerate(texts[d]) if line.split()]) for d in sorted(texts)]
    starts = [(d, filled, at) for d, filled in places for at in range(len(filled))]
    gone = {d: set() for d in texts}
    for here, (d, filled, at) in enumerate(starts):
        for e, others, start in starts[:here]:
            count = 0
            for i, j in zip(filled[at:], others[start:]):
                if texts[d][i].strip() != texts[e][j].strip():
                    break
                count += len(texts[d][i].split())
                if count >= least:
                    gone[d] |= set(range(max(filled[at], j + 1) if d == e else filled[at], i + 1))
    for d, filled in places:
        for i, j in zip(filled, filled[1:]):
            if {i, j} <= gone[d]:
                gone[d] |= set(range(i, j))
    return {d: "\n".join(line for i, line in enumerate(lines) if i not in gone[d]) for d, lines in texts.items()}


def test_line_dedup_matches_brute_force(spark):
    random.seed(3)
    pool = [words(random.choice([0, 1, 3, 8, 20, 60]), seed) for seed in range(25)]
    texts = [(i, "\n".join(random.choices(pool, k=random.randrange(1, 12)))) for i in range(80)]
    passage = "\n".join(pool[:12])
    texts += [(100 + i, f"{words(9, i)}\n{passage}\n{words(9, -i)}") for i in range(5)]
    texts += [(200, "\n".join([words(10, 99)] * 30))]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts), 50).collect()}
    assert found == plain_line_dedup(texts, 50)


def test_line_dedup_extends_matches_to_their_last_line(spark):
    start, tail = words(64, 1), "\n".join(words(n, n) for n in (4, 3, 20, 1, 21))
    docs = [(1, start), (2, f"{start}\n{tail}"), (3, f"{start}\n\n{tail}"), (4, f"{start}\n{tail}\n{words(9, 2)}"), (5, tail)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, docs)).collect()}
    # The tail alone has 49 words; it goes only where it follows the passage as in an earlier text.
    assert found == {1: start, 2: tail, 3: "", 4: words(9, 2), 5: tail}


def test_line_dedup_keeps_odd_rows_and_columns(spark):
    passage = words(60, 1)
    docs = table(spark, [(1, passage), (2, passage), (3, None), (4, ""), (5, words(49, 2)), (6, words(49, 2)), (1, passage), (None, passage)])
    rows = line_dedup.drop_repeated_lines(docs)
    assert rows.columns == [*docs.columns, "lines_removed"]
    found = sorted(((r["doc_id"] or -1, r["text"], r["lines_removed"]) for r in rows.collect()), key=str)
    # A document without an id comes first, as nulls do in Spark's order.
    assert found == sorted(
        [(-1, passage, 0), (1, "", 1), (1, "", 1), (2, "", 1), (3, None, 0), (4, "", 0), (5, words(49, 2), 0), (6, words(49, 2), 0)],
        key=str,
    )
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_decontamination_tolerates_substitutions_and_spares_clean_text(spark):
    item = words(40, 11)
    changed = item.split()
    for place in range(4, 40, 9):
        changed[place] = "other"
    docs = table(spark, [
        (1, f"{words(200, 1)} {item} {words(50, 2)}"), (2, f"{words(30, 3)}\n{' '.join(changed).upper()}!"),
        (3, words(500, 4)), (4, None), (5, ""), (6, " ".join(item.split()[10:26])), (7, " ".join(item.split()[:6])),
        (8, words(5000, 5) + " " + item),
    ])
    benchmark = spark.createDataFrame([(70, item), (71, "too short"), (72, None), (70, item), (73, words(9, 12))], "item_id long, text string")
    found = decontaminate.leaked_passages(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 70), (2, 70), (6, 70), (8, 70)}
    kept = decontaminate.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 7}
    assert decontaminate.leaked_passages(docs, benchmark.limit(0)).count() == 0


def plain_leaks(docs, items, masks=decontaminate.MASKS, stretch=13):
    found = set()
    for doc, text in docs:
        ours = re.findall(r"\w+", text.lower())
        for item, other in items:
            theirs = re.findall(r"\w+", other.lower())
            width = min(stretch, len(theirs))
            for (here, a), (there, b) in product(enumerate(ours), enumerate(theirs)):
                same = [here + i < len(ours) and there + i < len(theirs) and ours[here + i] == theirs[there + i] for i in range(10)]
                if any(all(same[i] for i, bit in enumerate(mask) if bit == "1") and max(here + len(mask) - len(ours), there + len(mask) - len(theirs)) <= 0 for mask in masks):
                    for back in range(min(here, there, width - 8) + 1):
                        pairs = zip(ours[here - back : here - back + width], theirs[there - back : there - back + width])
                        if sum(x == y for x, y in pairs) >= np.ceil(width * 0.8):
                            found.add((doc, item))
    return found


@pytest.mark.parametrize("most", [10**6, 0])
def test_decontamination_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", most)
    random.seed(12)
    items = [(i, words(random.randrange(8, 40), 100 + i)) for i in range(12)]
    docs = []
    for i in range(60):
        passage = random.choice(items)[1].split()
        start = random.randrange(len(passage) - 7)
        passage = [w if random.random() < 0.85 else "new" for w in passage[start : start + random.randrange(8, 30)]]
        docs.append((i, " ".join([words(random.randrange(1, 9), i), *passage, words(random.randrange(1, 9), -i)])))
    found = decontaminate.leaked_passages(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    expected = plain_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and 10 < len(expected) < 60


def test_decontamination_with_long_items(spark):
    items = [(i, words(2000, i)) for i in range(60)]
    docs = table(spark, [(i, f"{words(30, -i)} {' '.join(text.split()[900:950])}") for i, text in items])
    found = decontaminate.leaked_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_documents_of_equal_size_are_taken_equally_often():
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"id": range(200), "size": [10, 20] * 100, "chance": 0.3})
    taken = np.zeros(200)
    for _ in range(1000):
        settled = mixing._settle_bucket(rows.assign(place=rng.random(200), draw=rng.random(200)))
        taken[settled["id"]] += settled["chance"]
    assert np.all(abs(taken / 1000 - 0.3) < 0.07)


def test_rounding_keeps_the_weighted_sum_and_is_fair():
    random.seed(4)
    sizes = [random.randrange(0, 90) for _ in range(200)]
    chances = [0.3 if s else 0.0 for s in sizes]
    taken = np.zeros(200)
    for _ in range(400):
        settled = mixing.settle(sizes, chances, [random.random() for _ in sizes])
        assert abs(np.dot(settled, sizes) - np.dot(chances, sizes)) < 1e-6
        assert sum(0 < c < 1 for c in settled) <= 1
        taken += settled
    filled = np.array(sizes) > 0
    assert abs(taken[filled].mean() / 400 - 0.3) < 0.01 and np.all(abs(taken[filled] / 400 - 0.3) < 0.12)


def test_mix_meets_targets_and_reruns_agree(spark):
    random.seed(5)
    rows = [(i, words(random.randrange(1, 30), i), random.choice(["a", "a", "a", "a", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a", "x"), (9001, "", None, "x")], SCHEMA)
    found = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id", "copies"]
    assert found[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()
    assert len(found) == 3002 and found["copies"].between(0, 3).all()
    totals = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False)
    for _, group in totals:
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 30
    assert abs(totals["target"].first().sum() - found["size"].sum()) < 1e-3


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    # a may have 5 of 13 shares but stops at 30; the null source has no words; b and c share the rest 2 to 1.
    assert found == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0})
    assert mixing.source_targets(sized.limit(0)).count() == 0


def test_take_mix_repeats_documents(spark):
    docs = table(spark, [(1, words(10, 1))], "small").unionByName(table(spark, [(i, words(100, i)) for i in range(2, 30)], "z"))
    mix = mixing.take_mix(docs)
    assert mix.columns == [*docs.columns, "copy"]
    assert mix.where("doc_id = 1").select(F.max("copy")).first()[0] == 3
    assert mixing.take_mix(docs.limit(0)).count() == 0
