"""From raw documents to training shards: the corpus stages in order.

Every stage takes the documents that the one before it kept. Its result is written to the
shared folder and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.benchmark_leaks import without_benchmark
from cohortlens.llm.near_copies import without_near_copies
from cohortlens.llm.resharding import resharded, write_shards
from cohortlens.llm.source_mix import mixed
from cohortlens.llm.stages import documents, stage, stage_folder
from cohortlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return without_toxic(docs, documents(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_copies(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; n_chars follows the text."""
    clean = without_benchmark(docs, documents(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, high-quality text repeated until it has its target share."""
    return mixed(docs, documents(spark, sf_dir, "labels"))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written as equal-sized shards, with the shard of each and its place there."""
    return write_shards(resharded(docs), stage_folder(docs, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", cut_benchmark),
    ("mixing", mix_quality),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the corpus folder."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
