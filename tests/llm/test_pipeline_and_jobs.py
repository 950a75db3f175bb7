"""The ready-made jobs and the pipeline over small tables. All texts are made up."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import plain_fingerprint, words
from tillroll.llm import decontaminate, jobs, line_dedup, mixing, private_data, simhash
from tillroll.session import scratch_dir, write_intermediate

ITEM = words(40, 500)
PASSAGE = "\n".join(words(12, 600 + i) for i in range(6))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed):
    return "\n".join(f"{words(12, f'{seed}-{i}').capitalize()}." for i in range(6))


def junk(seed):
    return "\n".join(f"$$%% BUY ## {seed}{i} !!!! $$$ %%%" for i in range(20))


@pytest.fixture(scope="module")
def corpus(spark):
    """Good and poor documents, a repeated passage, copies, a benchmark leak, and empty or null ones."""
    texts = {i: junk(i) if i % 4 == 0 else prose(i) for i in range(1, 200)}
    texts |= {201: f"{prose(201)}\n{PASSAGE}", 202: f"{prose(202)}\n{PASSAGE}", 203: prose(1), 204: f"{prose(204)} {ITEM}", 205: None, 206: ""}
    rows = [(i, text, "xx", "ab"[i % 2], len(text or "")) for i, text in texts.items()]
    labels = [(i, int(i % 4 > 0), 0) for i in range(1, 200)]
    folder = scratch_dir(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_does_its_part(spark, corpus):
    folder, texts = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_intermediate(stage(spark, docs, folder), "test-stage")
        assert name == "mix" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    good = {i for i in range(1, 200) if i % 4}
    assert good | {201, 202, 203, 204} <= set(kept["quality"]) and not (set(range(1, 200)) - good) & set(kept["quality"])
    lined = kept["repeated passages"]
    assert set(lined) == set(kept["quality"]) and lined[202]["text"] == prose(202) and lined[201]["text"] == texts[201]
    assert lined[202]["n_chars"] == len(prose(202)) and lined[203]["text"] == ""
    assert good <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["benchmark leaks"]) == {204}
    assert set(kept["mix"]) <= set(kept["benchmark leaks"]) and len(kept["mix"]) > 60


def test_job_columns_follow_from_the_texts(spark, corpus):
    folder, texts = corpus
    fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds
    prints = {r["doc_id"]: r["fingerprint"] for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert prints == {i: f"{plain_fingerprint(text or ''):016x}" for i, text in texts.items()}
    quality = jobs.document_quality(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in quality} == {i: fold(i, 5) == 0 for i in texts}
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in quality)
    languages = jobs.document_languages(spark, folder).collect()
    assert {r["doc_id"]: (r["held_out"], r["lang_pred"]) for r in languages} == {i: (fold(i, 3) == 1, "xx" if text else "und") for i, text in texts.items()}
    for r in jobs.source_mix(spark, folder).collect():
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] in {r["size"] * n for n in range(4)}


def test_columns_of_any_name_are_carried_along(spark, corpus):
    names = "_runs _kept _leaking _copies _taken _id _spans _hash runs run_id run_text kept leaking taken times span_id span_hash spans id hash title size place draw".split()
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").where("doc_id > 195").withColumns({name: F.lit(name) for name in names})
    benchmark = spark.read.parquet(f"{corpus[0]}/benchmark.parquet")
    for result in (
        line_dedup.drop_repeated_lines(docs), simhash.keep_first_of_group(docs, 4, 4), decontaminate.drop_leaking(docs, benchmark),
        mixing.take_mix(docs), private_data.sanitise(docs),
    ):
        rows = result.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(names)]
