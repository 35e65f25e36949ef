"""The corpus pipeline's stages on rows made up here, and the whole run."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from encore.llm.simhash import simhash

ENGLISH = ["the weather is fine today and we walk along the river", "this book tells the story of a small town", "they said that nothing was wrong with it"]
GERMAN = ["das Wetter ist heute schön und wir gehen am Fluss entlang", "dieses Buch erzählt die Geschichte einer kleinen Stadt", "sie sagten dass damit nichts falsch war"]
ITEM = "which of the seven long rivers runs north past the old city walls and the winding green hills of home"
CLASHING = ("document", "dropped", "spans", "secret_of", "secret_spans", "found_id", "unknown_id", "score")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a benchmark and documents, some of them odd."""
    # made-up password
    rows = [(n, f"{text} {n}", lang) for lang, texts in (("en", ENGLISH), ("de", GERMAN)) for n, text in enumerate(texts * 10, 100 if lang == "de" else 0)]
    rows += [
        (200, None, "en"), (201, "12 ...", None), (202, f"we ask {ITEM} here", "en"), (203, "the password = hunter22 is in this line", "en"),
        (None, "the password = hunter22 is in this other line", "en"), (204, "a line that is there twice for sure", "en"), (None, "a line that is there twice for sure", "en"),
        (205, "one id with two texts of which one is fine", "en"), (205, f"one id with two texts and {ITEM}", "en"),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"source": F.lit("made up"), "n_chars": F.length("text").cast("long")})
    docs.select("*", *(F.lit("other").alias(c) for c in CLASHING)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(rows):
    return sorted(((r["doc_id"], r["text"]) for r in rows.collect()), key=str)


def test_languages_are_kept_by_choice(spark, docs):
    keep = lambda **choice: {r["doc_id"] for r in pipeline.keep_identified_languages(spark, docs, "", **choice).collect()}
    every = keep()
    assert every >= {*range(30), *range(100, 130), 202} and not every & {200, 201}
    assert keep(languages=["de"]) >= set(range(100, 130)) and not keep(languages=["de"]) & set(range(30))
    assert keep(min_score=1.1) == set()
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_identified_languages(spark, unnamed, "").count() == docs.count() - 2


def test_one_of_near_duplicates_stays(spark, docs):
    texts = [text for _, text in kept(pipeline.keep_one_of_near_duplicates(spark, docs, ""))]
    assert texts.count("a line that is there twice for sure") == 1
    groups = []
    for value in {simhash((r["text"] or "").encode()) for r in docs.collect()}:
        near = [g for g in groups if any((value ^ other).bit_count() <= 2 for other in g)]
        groups = [g for g in groups if g not in near] + [{value}.union(*near)]
    assert len(texts) == len(groups)


def test_only_the_leaked_text_goes(spark, docs, folder):
    rows = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert docs.exceptAll(rows).select("text").count() == 2 and not any(ITEM in (text or "") for _, text in kept(rows))
    assert (205, "one id with two texts of which one is fine") in kept(rows)


def test_secrets_go_from_every_row(spark, docs):
    rows = pipeline.remove_secrets(spark, docs, "")
    assert rows.columns == docs.columns and rows.count() == docs.count()
    assert not any("hunter22" in (text or "") for _, text in kept(rows))
    assert rows.where("text like '%[removed]%'").count() == 2 and docs.exceptAll(rows).count() == 2


def test_the_whole_run_packs_what_was_kept(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pipeline.run(spark, folder).collect()
    texts = [library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert 50 < len(texts) < 69 and not any("hunter22" in t or "seven long rivers" in t for t in texts)
