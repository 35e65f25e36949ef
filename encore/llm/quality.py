"""Quality rules: text statistics and decision lists learned from labelled texts."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import per_text

WHITE_SPACE = b"\t\n\x0b\x0c\r "
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_distinct_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in five-word windows found twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, total = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + WINDOW - max(covered, i)
            covered = i + WINDOW
    return total


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    removed = lambda signs: len(text) - len(text.translate(None, signs))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        removed(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        removed(CAPITALS),
        removed(b"!?"),
        len(set(words)),
    )


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, *COUNTS)``, one per input row.

    Words end at ASCII white space; ``word_chars`` counts their code points. A repeated
    line holds a word and equals an earlier line. Null and empty texts count 0.
    """

    def prepare():
        return lambda texts: list(np.array([count_text(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T)

    return per_text(docs, ", ".join(f"{c} long" for c in COUNTS), prepare, id_col, text_col)


#: What the rules compare with thresholds: each is one count over another.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
}


def ratio(name: str) -> Column:
    """A ratio of counts as a double; 0 where it would divide by 0."""
    over, under = RATIOS[name]
    return F.col(over) / F.greatest(F.col(under), F.lit(1))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = ratio(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return reduce(and_, (c.holds(table) for c in rule), np.ones(len(table), bool))


def _best_condition(table: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the greatest information gain over the rows left (FOIL's measure)."""
    best: tuple[float, Condition | None] = (0.0, None)
    positives, total = bad.sum(), len(bad)
    for feature in RATIOS:
        values = table[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        values = values[order]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        hits, rows = np.cumsum(bad[order])[cuts], cuts + 1
        for above, p, n in ((False, hits, rows), (True, positives - hits, total - rows)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(positives / total))
            at = int(np.argmax(gain))
            if gain[at] > best[0] + 1e-9:
                best = float(gain[at]), Condition(feature, above, float((values[cuts[at]] + values[cuts[at] + 1]) / 2))
    return best


def learn_rules(table: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95, min_rows: int = 4, seed: int = 0) -> list[Rule]:
    """An ordered list of rules, each a conjunction of thresholds that marks bad texts.

    Sequential covering: on two thirds of the rows a rule grows condition by condition
    until it covers no good text; on the other third its last conditions are pruned
    while that does not lower its precision. A rule that is right for ``min_precision``
    of at least ``min_rows`` rows is kept and its rows are removed; learning ends at
    the first rule that isn't. Without bad rows the list is empty.
    """
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(table)) < 2 / 3
    left = np.ones(len(table), bool)
    while (bad & left & growing).any():
        rows, rule = left & growing, ()
        while (bad & rows).any() and (~bad & rows).any() and len(rule) < 6:
            _, condition = _best_condition(table[rows], bad[rows])
            if condition is None:
                break
            rule += (condition,)
            rows = rows & condition.holds(table)

        def precision(rule: Rule, rows: np.ndarray) -> float:
            hit = covers(rule, table) & rows
            return (bad[hit].sum() + 1) / (hit.sum() + 2)

        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: precision(r, left & ~growing))
        hit = covers(rule, table) & left
        if hit.sum() < min_rows or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rule_verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that a text's counts meet, from 0; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        verdict = F.when(reduce(and_, (c.column() for c in rule)), F.lit(number)).otherwise(verdict)
    return verdict


def quality_verdicts(
    docs: DataFrame, labelled: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``(doc_id, *COUNTS, base_failed, failed_rule, kept)``, one per input row.

    ``labelled`` is a bounded sample of texts with a label of 1 for good and 0 for bad
    texts; its counts come to Spark's driver, where the rules are learned. Fixed rules come
    first: a text fails with fewer than 10 words or with over a fifth of its words
    repeated. Null and empty texts fail.
    """
    known = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    sample = text_counts(known, "label").select("doc_id", *(ratio(r).alias(r) for r in RATIOS)).toPandas()
    sample = sample.sort_values(["doc_id", *RATIOS], ignore_index=True)
    rules = learn_rules(sample, (sample["doc_id"] == 0).to_numpy())
    return (
        text_counts(docs, id_col, text_col)
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
        .withColumn("failed_rule", rule_verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )
