"""Whole jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import benchmark_leaks, question_and_answer
from encore.llm.language import identify_languages
from encore.llm.licenses import license_labels
from encore.llm.packing import pack_documents
from encore.llm.quality import quality_verdicts
from encore.llm.sampling import is_held_out, labelled_sample
from encore.llm.secrets import described, find_secrets
from encore.llm.sharding import regular_tree, shard_documents
from encore.llm.simhash import near_duplicate_groups
from encore.llm.token_counts import token_counts
from encore.llm.toxicity import toxicity_scores

END_OF_DOCUMENT = 2


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints are linked at 2 differing bits."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every text and whether it is kept, by rules learned from the quality labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    verdicts = quality_verdicts(docs, labelled_sample(docs, labels, "quality", max_rows=20_000))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every text."""
    strong = F.col("strong")
    number = lambda rank: F.size(F.filter(strong, lambda s: s["rank"] == rank)).cast("long")
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(described(strong), 256).alias("base_sha256"),
        described(F.col("spans")).alias("spans"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text under the 50k byte-level vocabulary."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, capacity=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document, and its shard once one more is added as a region of its own."""
    tree = regular_tree(regions=5, racks=2, shards=4)
    placed = shard_documents(table(spark, data_dir, "documents"), tree, [*tree, ("new region", "new rack", len(tree), 1.0)])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every text, from phrases and notice templates."""
    return license_labels(table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents, with the overlap found."""
    return benchmark_leaks(table(spark, data_dir, "documents"), question_and_answer(table(spark, data_dir, "benchmark")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the documents that are not held out."""
    docs, held_out = table(spark, data_dir, "documents"), is_held_out(F.col("doc_id"))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every text, learned from labels of documents that are not held out."""
    docs, labels, held_out = table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), is_held_out(F.col("doc_id"))
    scores = toxicity_scores(docs, labelled_sample(docs, labels.where(~held_out), "toxic", max_rows=10_000))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
