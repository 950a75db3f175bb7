"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, language, line_dedup, mixing, private_data, quality, simhash, url_filter, vectors, warc
from tillroll.session import scratch_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
QUALITY_THRESHOLD = 0.3
URL_RULES = [
    ("net/", url_filter.BLOCK),
    ("example.net/en/", url_filter.ALLOW),
    ("example.com/de/", url_filter.BLOCK),
    ("org/fr/", url_filter.ALLOW),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    """Fold of an id, the same wherever it is computed."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words or more that repeat earlier text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and the benchmark items whose passages they hold."""
    return decontaminate.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.LineModel:
    """Quality model that never sees the labels of every fifth document, which are kept for testing."""
    return quality.fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    return docs.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at fixed weights takes of every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the standing rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.filter_urls(_table(spark, folder, "pages"), rules)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of equal label."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"))


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of its places, and all spans."""
    found = private_data.private_spans(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(private_data.KINDS[:4])]
    return found.select(
        "doc_id", *counts, F.sha2(private_data.spans_as_text(F.col("base")), 256).alias("base_sha256"),
        private_data.spans_as_text(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit_from_table(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say about every page, after writing all pages and reading them back."""
    pages, archives = _table(spark, folder, "pages"), scratch_dir(spark, "page-archives")
    warc.write_archives(pages, archives)
    number = lambda name: F.col(name).cast(pages.schema["page_id"].dataType).alias(name if name != "page" else "page_id")
    return warc.read_archives(spark, archives, with_payload=False).select(
        number("page"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "url"
    )
