"""One job per text operator: reads the landed tables of a folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.llm import contamination, language, lexical_search, merkle, mixing, perplexity, privacy, repetition, sharding
from deedstar.llm import simhash, substrings, token_counts, toxicity
from deedstar.llm.texts import fold_of
from deedstar.session import read_table

MIN_WORDS = 50
TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept.

    Documents fail the base rules if they have fewer than 50 words or if more
    than half of their words lie in repeated sequences of three.
    """
    measured = repetition.repetition_rules(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("repetitive"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = docs.where(fold_of("doc_id", 3) != 1).select("doc_id", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), labels)
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of three-word sequences."""
    grouped = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", 3) != 1).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 64 shards of equal size."""
    placed = sharding.place_in_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "shard")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that languages meet their target shares."""
    docs = read_table(spark, folder, "documents")
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    return mixing.mixing_rates(docs, labels, LANGUAGE_WEIGHTS)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced, and how many were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return privacy.replace_private_data(docs, key=os.environ.get("SURROGATE_KEY", "surrogates"))


def benchmark_items(items: DataFrame) -> DataFrame:
    """Benchmark texts as question and answer: the last sentence is the answer."""
    answer = F.regexp_extract("text", r"([^.!?]+[.!?]*\s*)$", 1)
    question = F.expr("substring(text, 1, length(text) - length(answer))")
    return items.select("item_id", "text", answer.alias("answer")).select("item_id", question.alias("question"), "answer")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in training documents."""
    items = benchmark_items(read_table(spark, folder, "benchmark"))
    return contamination.find_leaks(read_table(spark, folder, "documents"), items)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 7) == 2
    model = perplexity.train_pairs(docs.where(~held_out))
    scored = perplexity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of twenty words that occur earlier; the words that stay as a digest."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents by language, which must notice changed lengths in a seventh of them."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = merkle.leaf_digest([F.col(c) for c in fields])
    changed = merkle.leaf_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), leaf.alias("leaf"),
                         F.when(fold_of("doc_id", 7) == 0, changed).otherwise(leaf).alias("changed"))
    proven = merkle.prove_rows(leaves)
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
