"""Toxicity scores: boosted trees over dense text features, with calibrated probabilities."""

from __future__ import annotations

import re
from math import log

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import WordTable, per_text, plain_words

FOLDS = 3
PREFIXES = (4, 5, 6)
NEAR = 5
#: Second-person words in English, German, French and Spanish.
YOU = set("you your yours yourself du dich dir dein deine ihr euch tu te toi ton vous votre tú ti tus usted ustedes".encode().split())
#: Digits that stand for letters in disguised words.
DISGUISE = bytes.maketrans(b"013457", b"oieast")
DISGUISED = re.compile(rb"[A-Za-z][0-9@$*!][A-Za-z*]")


def terms(word: bytes) -> list[bytes]:
    """What the lexicon may hold of a word: itself and its beginnings, digits undone."""
    if not word.isdigit():
        word = word.translate(DISGUISE)
    return [word, *(word[:n] + b"*" for n in PREFIXES if len(word) > n)]


def surplus(toxic: float, clean: float, all_toxic: float, all_clean: float) -> float:
    """Log-likelihood ratio of a term's use in toxic texts; 0 if it is not used more there."""
    share, total = all_toxic / max(1, all_toxic + all_clean), toxic + clean
    if toxic <= share * total:
        return 0.0
    part = lambda seen, expected: seen * log(seen / expected) if seen else 0.0
    return 2 * (part(toxic, share * total) + part(clean, (1 - share) * total))


class Features:
    """Dense features of a text, given a lexicon of terms with weights."""

    def __init__(self, lexicon: dict[bytes, float]):
        def describe(words: list[bytes]) -> list[bytes]:
            return [np.array([max(lexicon.get(t, 0.0) for t in terms(w)), w in YOU], np.float32).tobytes() for w in words]

        self.table = WordTable(describe)

    def __call__(self, texts: list[bytes]) -> list[list]:
        return [[self._row(t, np.frombuffer(known, np.float32).reshape(-1, 2)) for t, known in zip(texts, self.table.join([plain_words(t) for t in texts]))]]

    def _row(self, text: bytes, known: np.ndarray) -> list[float]:
        words, size = max(1, len(known)), max(1, len(text))
        weights = known[:, 0]
        hits = np.flatnonzero(weights)
        you = np.flatnonzero(known[:, 1])
        near = 0
        if len(hits) and len(you):
            gap = np.searchsorted(you, hits)
            distance = np.minimum(np.abs(hits - you[np.minimum(gap, len(you) - 1)]), np.abs(hits - you[np.maximum(gap - 1, 0)]))
            near = int((distance <= NEAR).sum())
        capitals = size - len(text.translate(None, bytes(range(65, 91))))
        marks = size - len(text.translate(None, b"!?*#$%&@"))
        return [
            float(len(hits)),
            len(hits) / words,
            float(weights.sum()),
            float(weights.max(initial=0.0)),
            float(near),
            len(you) / words,
            capitals / size,
            marks / size,
            len(DISGUISED.findall(text)) / words,
        ]


def learn_lexicons(sample: DataFrame, max_terms: int, least_surplus: float = 15.0) -> list[dict[bytes, float]]:
    """Lexicons of terms that toxic texts use more: one without each fold, then one of all.

    Terms are counted once per text. Weights are log odds.
    """
    distinct = lambda texts: [[list({t.decode(errors="ignore") for w in set(plain_words(text)) for t in terms(w)}) for text in texts]]
    counted = per_text(sample.withColumn("at", F.col("fold") * 2 + F.col("label")), "terms array<string>", lambda: distinct, id_col="at")
    columns = [f"n{at}" for at in range(2 * FOLDS)]
    by_term = counted.select(F.col("doc_id").alias("at"), F.explode("terms").alias("term")).groupBy("term")
    counts = by_term.agg(*(F.count(F.when(F.col("at") == at, 1)).alias(c) for at, c in enumerate(columns)))
    toxic = sum(F.col(c) for c in columns[1::2])
    top = counts.where(toxic >= 3).orderBy((toxic * toxic / sum(map(F.col, columns))).desc(), "term").limit(max_terms).collect()
    sizes = {row["at"]: row["count"] for row in sample.groupBy((F.col("fold") * 2 + F.col("label")).alias("at")).count().collect()}
    lexicons = []
    for left_out in [*range(FOLDS), None]:
        places = [[2 * fold + label for fold in range(FOLDS) if fold != left_out] for label in (0, 1)]
        all_clean, all_toxic = (sum(sizes.get(at, 0) for at in p) for p in places)
        lexicon = {}
        for row in top:
            clean, bad = (sum(row[f"n{at}"] for at in p) for p in places)
            if bad >= 3 and surplus(bad, clean, all_toxic, all_clean) >= least_surplus:
                lexicon[row["term"].encode()] = log((bad + 0.5) / (all_toxic + 1)) - log((clean + 0.5) / (all_clean + 1))
        lexicons.append(lexicon)
    return lexicons


def toxicity_scores(
    docs: DataFrame, labelled: DataFrame, max_terms: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``(doc_id, score)``, one per input row, the score from 0 to 1.

    ``labelled`` is a bounded sample of texts (columns ``text`` and ``toxic``, 1 or 0). Its
    distinct texts fall into folds by hash; a fold's features come from the lexicon of
    the other folds, so trees see them as they see new texts. The trees learn from all but
    one fold, and isotonic regression on that one turns their scores into probabilities.
    Null and empty texts are scored like any text without findings. Without both
    kinds of label every score is 0. If so few texts are labelled that a fold is empty, the trees
    learn from all of them and aren't calibrated.
    """
    session = docs.sparkSession
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("label"))
    rows = rows.groupBy("text").agg(F.max("label").alias("label"))
    sample = rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(0.0).alias("score"))
    *without_fold, lexicon = (session.sparkContext.broadcast(x) for x in learn_lexicons(sample, max_terms))

    def featured(texts: DataFrame, known, id_col: str, text_col: str) -> DataFrame:
        found = per_text(texts, "features array<double>", lambda: Features(known.value), id_col, text_col)
        return found.select("doc_id", array_to_vector("features").alias("features"))

    folds = [featured(sample.where(F.col("fold") == n), known, "label", "text").withColumnRenamed("doc_id", "label") for n, known in enumerate(without_fold)]
    training = folds[0]
    for fold in folds[1:-1]:
        training = training.union(fold)
    few = sample.select("fold").distinct().count() < FOLDS
    if few:
        training = training.union(folds[-1])
    training = training.withColumn("label", F.col("label").cast("double")).coalesce(4)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(training)
    raw = lambda rows: trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    if few:
        return raw(featured(docs, lexicon, id_col, text_col)).select("doc_id", F.col("raw").alias("score"))
    known = raw(folds[-1]).select(F.col("label").cast("double"), "raw")
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(known)
    scored = calibrated.transform(raw(featured(docs, lexicon, id_col, text_col)).select("doc_id", "raw"))
    # calibration makes steps; a little of the raw score keeps the order within a step
    return scored.select("doc_id", (0.98 * F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)) + 0.02 * F.col("raw")).alias("score"))
