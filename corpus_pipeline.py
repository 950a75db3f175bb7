"""From raw documents to a training mix, in five stages.

Each stage reads what the stage before has kept. All but the last return the
columns of the documents; the last repeats documents as often as the mix takes
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, jobs, line_dedup, mixing, quality, simhash
from tillroll.session import write_intermediate


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete long passages that repeat earlier text, and bring the character count up to date."""
    shorter = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_first_of_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources at their target weights."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality", drop_poor),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
