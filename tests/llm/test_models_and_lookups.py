"""Classifiers by held-out accuracy; look-ups against brute force. All texts, addresses and numbers are made up."""

import random
import re
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language, private_data, quality, quotes, url_filter, vectors

SOUNDS = {"north": "strakvelund", "south": "oaieloramu", "east": "çéñüßzhqy"}


def text(letters, count, seed):
    random.seed(f"{letters}{seed}")
    return " ".join("".join(random.choices(letters, k=random.randrange(2, 9))) for _ in range(count))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rows = [(i, text(SOUNDS[lang], 30, i), lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    model = language.fit_from_table(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(text(s, 20, 1000 + i), lang) for i in range(30) for lang, s in SOUNDS.items()]
    assert np.mean([model.predict(t)[0] == lang for t, lang in unseen]) > 0.95
    for odd in (None, "", " \n", "123 -- 456"):
        assert model.predict(odd) == ("und", 0.0, False)
    frame = spark.createDataFrame([(rows[0][1],), (None,)], "text string").select(language.language_of(F.col("text"), model).alias("x"))
    assert [r["x"]["lang_pred"] for r in frame.collect()] == ["north", "und"]
    assert all(0 <= model.predict(t)[1] <= 1 for t, _ in unseen)


def test_language_model_without_or_with_one_language(spark):
    none = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.fit_from_table(none).predict("abc")[0] == "und"
    assert language.fit_languages(["abc"], ["xx"]).predict("anything")[0] == "xx"


def test_codewords_differ_in_many_bits():
    code = language.codewords(6, 15)
    assert min((code[a] != code[b]).sum() for a in range(6) for b in range(a)) >= 5
    assert (abs(code.sum(0)) < 6).all()
    for count in (2, 8, 9, 40, 200):
        code = language.codewords(count, language.code_length(count))
        assert min((code[:a] != code[a]).sum(1).min() for a in range(1, count)) >= 5


def test_every_language_is_learned_however_many_there_are(spark):
    random.seed(11)
    sounds = {f"l{i}": "".join(random.sample("abcdefghijklmnopqrstuvwxyz", 6)) for i in range(30)}
    rows = [(i, text(sounds[lang], 30, i), lang) for i, lang in enumerate(list(sounds) * 8)]
    model = language.fit_from_table(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_documents=100)
    assert model.languages == sorted(sounds)
    assert np.mean([model.predict(text(s, 40, 1))[0] == lang for lang, s in sounds.items()]) > 0.8


def prose(seed):
    return "\n".join(text("etaoinshrdlu", 12, f"{seed}{i}").capitalize() + "." for i in range(6))


def junk(seed):
    return "\n".join(" ".join(["$$%%", "BUY", "##"] * 6) + str(seed) for _ in range(6))


def test_quality_on_unseen_texts(spark):
    docs = spark.createDataFrame(
        [(i, prose(i) if i % 4 else junk(i)) for i in range(200)] + [(500, None), (501, "")], "doc_id long, text string"
    )
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(500, 1), (900, 0), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert all(model.score(prose(f"new{i}")) > 0.8 for i in range(20))
    assert all(model.score(junk(f"new{i}")) < 0.2 for i in range(20))
    mixed = model.score(prose(1) + "\n" + "\n".join([junk(1)] * 3))
    assert model.score(junk(2)) < mixed < model.score(prose(2))
    scores = docs.select(quality.quality_score(F.col("text"), model).alias("s")).toPandas()["s"]
    assert scores.between(0, 1).all() and len(scores) == 202


def test_quality_without_labels_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels).score("anything") == 0.5


def test_line_marginals_match_enumeration():
    unary, bond = np.array([0.7, -1.2, 0.1, 2.0]), 0.8
    weight, good = 0.0, np.zeros(4)
    for state in range(16):
        labels = np.array([state >> i & 1 for i in range(4)])
        mass = np.exp(unary @ labels + bond * (labels[1:] == labels[:-1]).sum())
        weight, good = weight + mass, good + mass * labels
    forward, backward = quality.chain_messages(unary, bond)
    assert 1 / (1 + np.exp(-(unary + forward + backward))) == pytest.approx(good / weight)


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("shop.example.org/", "block"), ("org/a", "allow")]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fitting = []
    for rule, verdict in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule), len(name), rule, verdict))
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_urls_are_judged_by_the_longest_rule(spark, monkeypatch):
    hosts = ["example.net", "www.example.NET", "net", "planet", "shop.example.org", "x.org", "org", "a.b.shop.example.org"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/en/", "/en", "/ab#x", "?a=/en/", "//en/")]
    urls += [None, "", "no scheme/en/", "://", "http://a://net/", "x://ü.net/ü"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(RULES + RULES[:1], "rule string, verdict string")
    expected = {i: judged(u) for i, u in enumerate(urls)}
    rows = lambda: {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()}
    assert rows() == expected
    monkeypatch.setattr(url_filter, "MOST_RULES", 2)
    assert rows() == expected
    monkeypatch.undo()
    assert url_filter.filter_urls(pages.limit(3), rules.limit(0)).select("rule", "verdict").distinct().collect() == [(None, "allow")]


@pytest.mark.parametrize("most", [10**6, 1])
def test_length_of_url_rules_is_counted_in_characters(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MOST_RULES", most)
    rules = spark.createDataFrame([("a.b.c/x", "allow"), ("b.c/xéé", "block"), (None, "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b.c/xéé"), (2, "http://b.c/xéé")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, rules).collect()} == {1: "allow", 2: "block"}
    with pytest.raises(ValueError, match="no slash"):
        url_filter.filter_urls(pages, spark.createDataFrame([("b.c", "block")], "rule string, verdict string"))


def test_a_dense_pivot_list_is_dealt_over_several_tasks(spark):
    rows = [(i, 0, 2, 0, [1.0, float(i)]) for i in range(2000)]
    listed = spark.createDataFrame(rows, "rep long, label int, length int, pivot int, vector array<double>")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert vectors.block_pairs(listed).select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_vectors_match_brute_force(spark):
    random.seed(6)
    generator = np.random.default_rng(6)
    rows = []
    for _ in range(60):
        centre = generator.normal(size=32)
        rows += [(len(rows) + i, (centre + generator.normal(size=32) * 0.09).tolist(), random.choice([0, 0, 1])) for i in range(8)]
    rows += [(1000, rows[0][1], rows[0][2]), (1001, None, 0), (1002, [0.0] * 32, 0), (1003, [nan] * 32, 0), (1004, [inf] + [1.0] * 31, 0),
             (1005, [None] * 32, 0), (1006, rows[0][1], None), (1007, [], 0), (1008, [1.0, 2.0], 0), (1009, [2.0, 4.0], 0)]
    usable = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if i <= 1000 or i > 1007}
    links = {i: {j for j, (w, other) in usable.items() if i != j and label == other and len(v) == len(w) and v @ w >= 0.98} for i, (v, label) in usable.items()}
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    total = sum(map(len, links.values()))
    assert len(found) == len(rows) and total > 300
    assert 0.97 * total <= found["n_links"].sum() <= total
    assert all(found.loc[i, "n_links"] <= len(links.get(i, ())) for i in found.index)
    assert found.loc[range(1001, 1008), "n_links"].sum() == 0 and found.loc[1009, "component_id"] == 1008
    assert (found["kept"] == (found["component_id"] == found.index)).all()


def test_long_pivot_lists_are_compared_in_blocks(spark, monkeypatch):
    generator = np.random.default_rng(8)
    centre = generator.normal(size=16)
    rows = [(i, (centre + generator.normal(size=16) * 0.02).tolist(), 1) for i in range(700)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    assert (found["component_id"] == 0).all() and found["n_links"].sum() >= 0.98 * 700 * 699


TEXTS = [
    "Write to ann.lee@mail.example.com, or a@b, or x@@y.z or call +44 (20) 7946-0958.",
    "Card 4111 1111 1111 1111 is valid, 4111 1111 1111 1112 is not; host 10.0.0.255, not 10.0.0.256 or 1.2.3.4.5.6.7.8",
    "é ü a.b@c.d.e@f.g +1 5 +123456789 +1234567890123456 0000000000000",
    "", "@", "+", "1.2.3", "a@b.c@d.e",
]


def plain_entities(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(p) <= 255 for p in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and total % 10 == 0)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
    return sorted(found)


def test_entities_match_plain_patterns():
    random.seed(9)
    pieces = ["a", "@", ".", "b-c", "1", "25", "255", "4111111111111111", "+", " ", "(", ")", "-", "é", "_%"]
    for text in TEXTS + ["".join(random.choices(pieces, k=30)) for _ in range(3000)]:
        assert private_data.find_entities(text) == plain_entities(text), text


def test_disclosing_words_are_found_and_removed(spark):
    rows = [(i, f"{text('aeiou', 12, i)} the captain Zebrano wrote from zoe@mail.example.com {text('klmno', 12, i)}") for i in range(6)]
    rows += [(i, f"{text('prstu', 20, i)} the captain slept") for i in range(10, 300)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: {rows[i][1][s["start"] : s["end"]] for s in r["spans"]} for i, r in enumerate(
        private_data.private_spans(docs).orderBy("doc_id").collect())}
    assert all({"Zebrano", "zoe@mail.example.com"} <= found[i] and "captain" not in found[i] for i in range(6))
    assert not any(found[i] for i in range(10, 300)) and not found[400] and not found[401]
    clean = {r["doc_id"]: r["text"] for r in private_data.sanitise(docs).collect()}
    assert "[email]" in clean[0] and "Zebrano" not in clean[0] and clean[400] is None and clean[10] == rows[6][1]


def test_disclosing_words_are_found_anywhere_in_a_document(spark):
    # Invented people: the first is named far from the address, the second beside three mentions in one document.
    rows = [(i, f"Zebrano {text('aeiou', 40, i)} zoe@mail.example.com {text('klmno', 40, i)} by Zebrano.") for i in range(6)]
    rows += [(6, " ".join(f"{text('aeiou', 40, i)} Quillor ann@mail.example.com" for i in range(20, 23)) + f" {text('aeiou', 40, 9)} Quillor")]
    # Copies of one text are no evidence against its words.
    rows += [(i, f"{text('bcdfg', 40, 1)} copied@mail.example.com") for i in range(7, 12)]
    rows += [(i, f"{text('prstu', 20, i)} by") for i in range(20, 300)]
    clean = {r["doc_id"]: r["text"] for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, said in rows:
        expected = said.replace("Zebrano", "").replace("Quillor", "")
        for name in ("zoe", "ann", "copied"):
            expected = expected.replace(f"{name}@mail.example.com", "[email]")
        assert clean[i] == expected


def test_quotations_are_linked_and_taken_out(spark):
    # Invented mails: the last two both answer the first.
    mails = [
        (1, 0, "ann", "Shall we meet?\nOn Monday.", "x"), (1, 1, "bob", "> Shall we meet?\nYes.\n> On  monday.\nAt ten.", "x"),
        (1, 2, "ann", "Fine.\n> Yes.\n> At ten.\n>> Shall we meet?", "x"), (1, 3, "cy", ">On Monday.\nNo.", "x"),
        (2, 0, "dee", "> Shall we meet?\nWho?", "x"), (2, 1, "eve", None, "x"), (2, 2, "eve", "", "x"), (None, 0, "gil", "> Who?", "x"),
    ]
    schema = "conv_id long, turn long, role string, text string, conv string"
    found = {(r["conv_id"], r["turn"]): r for r in quotes.link_quotations(spark.createDataFrame(mails, schema)).collect()}
    assert len(found) == len(mails)
    assert [found[1, t]["reply_to"] for t in range(4)] == [None, 0, 1, 0]
    assert [found[1, t]["text"] for t in range(4)] == ["Shall we meet?\nOn Monday.", "Yes.\nAt ten.", "Fine.", "No."]
    assert [found[1, t]["depth"] for t in range(4)] == [0, 1, 2, 1] and {found[1, t]["thread"] for t in range(4)} == {0}
    assert [found[2, t]["reply_to"] for t in range(3)] == [None] * 3 and found[2, 1]["text"] is None
    assert quotes.link_quotations(spark.createDataFrame([], schema)).count() == 0


def test_whole_passages_are_linked_before_single_lines(spark):
    # Invented mails that all end in one signature; the fourth breaks the lines it quotes anew.
    sign = "Kind regards\nThe tea club"
    mails = [
        (1, 1, "ann", f"Shall we meet on Monday?\n{sign}"), (1, 2, "ann", f"Bring cups.\n{sign}"),
        (1, 3, "bob", "Yes.\n> Shall we meet on Monday?\n> Kind regards\n>\n> The tea club"),
        (1, 4, "cy", "No.\n> Shall we meet\n> on Monday? Kind regards\n> The tea club"),
    ]
    found = quotes.link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string"))
    assert {r["turn"]: (r["reply_to"], r["quoted_lines"]) for r in found.collect()} == {1: (None, 0), 2: (None, 0), 3: (1, 3), 4: (1, 3)}


def test_one_long_conversation_is_spread_over_ranges(spark):
    # Invented mails: everybody says "hello" and quotes it, so one line of one conversation has all rows.
    # Some quote all of the mail three before, some its lines in another order.
    quoted = lambda t: {0: f"> hello\n> mail {t - 3}", 1: f"> mail {t - 3}\n> hello"}.get(t % 5 if t >= 3 else None, "> hello")
    mails = [(1, t, "ann", f"hello\nmail {t}\n{quoted(t)}") for t in range(300)]
    mails += [(None, 0, "bob", "hello")] * 2
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = quotes.link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.set(setting, before)
    linked = {r["turn"]: r for r in rows if r["conv_id"] == 1}
    parents, threads = {}, {}
    for t in range(300):
        # A mail quoted as a whole is the one answered. Otherwise "hello" was last said one mail ago,
        # and a tie of one line each goes to the later mail.
        parents[t] = (t - 3 if t % 5 == 0 else t - 1) if t else None
        threads[t] = 0
    assert {t: r["reply_to"] for t, r in linked.items()} == parents
    assert {t: r["thread"] for t, r in linked.items()} == threads
    assert [linked[t]["position"] for t in range(300)] == list(range(1, 301))
    assert sorted(r["position"] for r in rows if r["conv_id"] is None) == [1, 2]
