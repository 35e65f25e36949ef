"""Periodic runs against a comparison of every word with all later ones."""

import random

import numpy as np
import pytest

from encore.llm.periodic import PRIME, modulo, periodic_runs, runs_of, transform


def plain_runs(words, least=24, exponent=3):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, exponent * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive_words(rng):
    """A made-up text of pieces that repeat, whole or broken off."""
    words = []
    for _ in range(rng.randint(0, 6)):
        piece = [f"w{rng.randint(0, rng.choice([1, 3, 50]))}" for _ in range(rng.choice([1, 2, 3, 5, 9, 17, 40, 70]))]
        size = rng.randint(1, max(24, 4 * len(piece)))
        words += (piece * (size // len(piece) + 1))[:size]
    return words


def test_runs_and_collapsed_texts_equal_plain_comparison(spark):
    rng = random.Random(7)
    texts = [repetitive_words(rng) for _ in range(300)]
    docs = spark.createDataFrame([(n, " \n".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs(docs).collect():
        words, runs = texts[row["doc_id"]], [tuple(r) for r in row["runs"]]
        assert runs == plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_periods_beyond_the_largest_block():
    rng = random.Random(8)
    for _ in range(60):
        words = repetitive_words(rng)
        ids = np.array([int(w[1:]) for w in words], np.int64)
        found = runs_of(ids, np.zeros(len(ids), np.int64), np.full(len(ids), len(ids)), largest=16)
        assert [(a, b - a, p) for a, b, p in found] == plain_runs(words)


@pytest.mark.parametrize("size", [16, 64, 4096])
def test_transform_has_an_inverse(size):
    values = np.random.default_rng(size).integers(0, PRIME, (3, size)).astype(float)
    assert (modulo(transform(transform(values), inverse=True) * pow(size, -1, PRIME)) == values).all()


def test_runs_of_odd_texts(spark, odd_texts):
    rows = periodic_runs(odd_texts).collect()
    assert len(rows) == 8
    assert {(r["doc_id"], tuple(map(tuple, r["runs"]))) for r in rows if r["runs"]} == {(5, ((0, 21_000, 7),))}
    assert {r["collapsed"] for r in rows if r["doc_id"] in (1, 2, 3)} == {""}
    assert periodic_runs(odd_texts.limit(0)).count() == 0
