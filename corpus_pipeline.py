"""Preparing a text corpus for training, stage by stage.

Every stage is a function of ``(spark, docs, data_dir)`` whose result is stored and
read again as the next one's ``docs``. All but the last return the columns of
``docs``. A null text has no language and leaves at the first stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import benchmark_leaks, question_and_answer
from encore.llm.jobs import END_OF_DOCUMENT, table, tokenizer_path
from encore.llm.language import identify_languages
from encore.llm.packing import pack_documents
from encore.llm.secrets import find_secrets, redacted
from encore.llm.simhash import near_duplicate_groups
from encore.sources.store import work_root

#: Bytes of decisions that are sent to every task.
SMALL = 10 << 20


def _free(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores as make it a new one."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text: a decision on one text never hits another one with its id.

    Rows that share both, null ids and texts included, are one document.
    """
    key = _free(docs, "document")
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text"))), key


def _sent_if_small(rows: DataFrame, size: Column) -> DataFrame:
    """The rows, stored, and marked to be sent to every task if their ``size`` in bytes adds up to SMALL at most.

    Documents are then joined where they are; only beyond that are their texts shuffled.
    """
    rows = rows.checkpoint()
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return F.broadcast(rows) if total <= SMALL else rows


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The keyed documents whose key isn't in the one column of ``dropped``."""
    other = _free(docs, "dropped")
    return docs.join(_sent_if_small(dropped.toDF(other), F.lit(50)), F.col(key).eqNullSafe(F.col(other)), "left_anti").drop(key)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: Sequence[str] | None = None, min_score: float = 0.4
) -> DataFrame:
    """Keep documents in one of ``languages`` (by default any that ``docs`` names) with a score of at least ``min_score``.

    Texts in no language, without a letter, or null go. If no document names its language,
    nothing can be learned, and all texts with a letter stay.
    """
    keyed, key = _keyed(docs)
    found = identify_languages(keyed, docs, id_col=key)
    wanted = F.col("lang_pred").isin(*languages) if languages is not None else F.lit(True)
    rejected = found.where((F.col("lang_pred") == "und") | ~wanted | (F.col("score") < min_score)).select("doc_id")
    if docs.where("lang is not null").isEmpty():
        return docs.where(F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False)))
    return _without(keyed, key, rejected)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; a null id is the smallest."""
    keyed, key = _keyed(docs)
    groups = near_duplicate_groups(keyed, shingle_words=3, max_bits=2, id_col=key)
    return _without(keyed, key, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed, key = _keyed(docs)
    leaks = benchmark_leaks(keyed, question_and_answer(table(spark, data_dir, "benchmark")), id_col=key)
    return _without(keyed, key, leaks.select("doc_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    keyed, key = _keyed(docs)
    other, spans = _free(keyed, "secret_of"), _free(keyed, "secret_spans")
    found = find_secrets(keyed, id_col=key).where(F.size("spans") > 0).select("doc_id", "spans").toDF(other, spans).dropDuplicates([other])
    found = _sent_if_small(found, 50 + 40 * F.size(spans))
    joined = keyed.join(found, F.col(key).eqNullSafe(F.col(other)), "left")
    text = F.when(F.col(spans).isNotNull(), redacted(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, capacity=4096)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; results go to a new folder below spark.checkpoint.dir."""
    folder = f"{work_root(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
