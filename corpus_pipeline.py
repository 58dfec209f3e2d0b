"""From raw documents to a training corpus in shards.

Every stage takes the documents that the stage before it wrote, and returns the
ones to go on with.  Stages are written to Parquet in the session's shared
folder, so a stopped run loses one stage at most and every stage reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.llm import contamination, mixing, sharding, simhash, toxicity
from deedstar.llm.queries import LANGUAGE_WEIGHTS, benchmark_items
from deedstar.session import read_table, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove toxic documents."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels").select("doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return contamination.without_leaks(docs, benchmark_items(read_table(spark, folder, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share of tokens; every document stays."""
    rates = mixing.mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)
    return mixing.mixed_documents(docs, rates, min_copies=1)


def place_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the shard of every document."""
    return sharding.place_in_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mix", mix_languages),
    ("shards", place_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result has their columns and ``shard``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
