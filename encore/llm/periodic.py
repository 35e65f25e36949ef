"""Periodic runs in texts: stretches of words that repeat themselves three times or more.

A run's period is found by convolution. At each scale a text is cut into blocks of a
power of two, and a number-theoretic transform gives the summed squared differences between a block
and every place in the stretches after it. Where they are zero the block occurs again, and the distance
is a period that may go on in both directions.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from encore.llm.texts import per_text

#: A prime with roots of unity of order 2**20, small enough for exact products in 64-bit floats.
PRIME, ROOT = 7_340_033, 3
SMALLEST = 8
LARGEST = 1 << 19
#: Largest transform made by one matrix product.
DENSE = 32
HASH_PRIME = (1 << 31) - 1
RUNS = "array<struct<start:long,length:long,period:long>>"


def modulo(values: np.ndarray) -> np.ndarray:
    """Remainders from 0 to PRIME - 1 of whole numbers below 2**53 in floats."""
    rest = values - np.floor(values * (1.0 / PRIME)) * PRIME
    rest += PRIME * (rest < 0)
    rest -= PRIME * (rest >= PRIME)
    return rest


@cache
def powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """w ** (row * column), where w is a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    line = np.ones(size, np.int64)
    for done in (1 << k for k in range(size.bit_length() - 1)):
        line[done : 2 * done] = line[:done] * pow(root, done, PRIME) % PRIME
    return line[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float)


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, in the order of frequencies; the inverse isn't divided by the size."""
    count, size = values.shape
    if size <= DENSE:
        return modulo(values @ powers(size, size, size, inverse))
    few, many = DENSE, size // DENSE
    table = values.reshape(count, few, many)
    columns = modulo(np.matmul(powers(few, few, few, inverse), table))
    columns = modulo(columns * powers(size, few, many, inverse))
    rows = transform(columns.reshape(count * few, many), inverse).reshape(count, few, many)
    return rows.transpose(0, 2, 1).reshape(count, size)


def repeats(ids: np.ndarray, ends: np.ndarray, block: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a block of words occurs again, ``first`` to ``first`` + 1 blocks further on.

    ``ids`` are numbers of words, and ``ends`` says where each word's text ends. Of neighbouring
    blocks that occur again at one distance only the first is named.
    """
    starts = np.arange(0, len(ids) - (first + 1) * block + 1, block)
    wanted = np.flatnonzero(starts + (first + 1) * block <= ends[starts])
    if not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    used = np.unique(np.concatenate([wanted, wanted + first, wanted + first + 1]))
    padded = np.zeros((len(used), 2 * block))
    flat = used[:, None] * block + np.arange(block)
    inside = flat < len(ids)
    padded[:, :block][inside] = ids[flat[inside]] % PRIME
    squares = modulo(padded[:, :block] ** 2)
    spectra = transform(padded)
    at, one, two = (np.searchsorted(used, wanted + n) for n in (0, first, first + 1))
    # the block turned round, times the two blocks that it is laid over
    turned = np.concatenate([spectra[at, :1], spectra[at, :0:-1]], axis=1)
    sign = np.where(np.arange(2 * block) % 2, -1.0, 1.0)
    product = transform(modulo(turned * modulo(spectra[one] + sign * spectra[two])), inverse=True)[:, : block + 1]
    product = modulo(product * pow(2 * block, -1, PRIME))
    sums = np.concatenate([np.zeros((len(at), 1)), np.cumsum(np.concatenate([squares[one], squares[two]], axis=1), axis=1)], axis=1)
    overlaid = sums[:, block:] - sums[:, : block + 1]
    same = modulo(squares[at].sum(axis=1)[:, None] + overlaid - 2 * product + 2 * PRIME) == 0
    new = same.copy()
    new[1:] &= ~(same[:-1] & (np.diff(wanted) == 1)[:, None])
    row, lag = np.nonzero(new)
    return starts[wanted[row]], lag + first * block


class Stretches:
    """How far two places of a sequence agree, by hashes of its beginnings."""

    def __init__(self, ids: np.ndarray):
        size, self.ids = len(ids), ids
        self.power = np.ones(size + 1, np.uint64)
        done = 1
        while done <= size:
            part = self.power[done : 2 * done]
            part[:] = self.power[: len(part)] * np.uint64(pow(1_000_003, done, HASH_PRIME)) % np.uint64(HASH_PRIME)
            done *= 2
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed % np.uint64(HASH_PRIME) * self.power[:-1] % np.uint64(HASH_PRIME), dtype=np.uint64)])

    def equal(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        part = lambda a, b: (self.sums[b] - self.sums[a]) % np.uint64(HASH_PRIME)
        return part(start, end) * self.power[distance] % np.uint64(HASH_PRIME) == part(start + distance, end + distance)

    def reach(self, start: np.ndarray, distance: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``start`` on, forwards or backwards, equal those ``distance`` further."""
        least, most = np.zeros_like(room), room.copy()
        while (least < most).any():
            middle = (least + most + 1) // 2
            a, b = (start, start + middle) if way > 0 else (start - middle, start)
            same = self.equal(a, b, distance)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least


def runs_of(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int = 24, exponent: int = 3, largest: int = LARGEST) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` of texts that lie one after another in ``ids``.

    ``begins`` and ``ends`` give, for each word, the limits of its text. A run with period p holds a
    block of p / 2 to p words, aligned to that scale, together with its repeat; the hashes
    that extend a repeat are confirmed word by word.
    """
    longest = int((ends - begins).max(initial=0))
    found: dict[tuple[int, int], int] = {}
    stretches = None
    block = SMALLEST
    while exponent * block <= longest or block == SMALLEST and longest >= least:
        lags = [0, 1] if block == SMALLEST else [1]
        if 2 * block > largest:
            lags = range(min(lags), longest // (exponent * block) + 1)
        for first in lags:
            place, distance = repeats(ids, ends, block, first)
            some = (distance > 0) & (place + block + distance <= ends[place])
            place, distance = place[some], distance[some]
            if not len(place):
                continue
            stretches = stretches or Stretches(ids)
            start = place - stretches.reach(place, distance, place - begins[place], -1)
            end = place + distance + stretches.reach(place, distance, ends[place] - distance - place, 1)
            long = end - start >= np.maximum(least, exponent * distance)
            for a, b, p in zip(start[long].tolist(), end[long].tolist(), distance[long].tolist()):
                if p < found.get((a, b), p + 1):
                    found[a, b] = p
        if 2 * block > largest:
            break
        block *= 2
    return [(a, b, p) for a, b, p in _confirmed(ids, found, least, exponent)]


def _confirmed(ids: np.ndarray, found: dict[tuple[int, int], int], least: int, exponent: int) -> list[tuple[int, int, int]]:
    """The runs, each cut where its words differ although their hashes agreed."""
    kept: dict[tuple[int, int], int] = {}
    for (start, end), period in found.items():
        differ = np.flatnonzero(ids[start : end - period] != ids[start + period : end])
        borders = [start - 1, *(start + differ).tolist(), end - period]
        for before, after in zip(borders, borders[1:]):
            a, b = before + 1, after + period
            if b - a >= max(least, exponent * period):
                kept[a, b] = min(period, kept.get((a, b), period))
    return sorted((a, b, p) for (a, b), p in kept.items())


def periodic_runs(docs: DataFrame, least: int = 24, exponent: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, runs, collapsed)``, one per input row.

    Words end at ASCII white space. A run is a stretch of words with smallest period p, of at least
    ``least`` and ``exponent`` * p words, that can't be longer on either side; ``runs`` has each one's
    start (a word's number from 0), length and period, by start and then period. ``collapsed`` is the
    text with one space between words, and of each run only the first p words, less what another run
    drops of them. Null and empty texts have no runs and an empty ``collapsed``.

    ``least`` is 24 or more and ``exponent`` 3 or more, as shorter runs needn't hold a whole block.
    """
    if least < 3 * SMALLEST or exponent < 3:
        raise ValueError("runs have 24 words and three periods or more")

    def find(texts: list[bytes]) -> list[list]:
        split = [text.split() for text in texts]
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for words in split for w in words], np.int64)
        sizes = np.array([len(words) for words in split])
        limits = np.concatenate([[0], np.cumsum(sizes)])
        begins, ends = limits[:-1].repeat(sizes), limits[1:].repeat(sizes)
        of_text: dict[int, list] = {}
        for start, end, period in runs_of(ids, begins, ends, least, exponent):
            text = int(np.searchsorted(limits, start, side="right")) - 1
            of_text.setdefault(text, []).append((start - int(limits[text]), end - start, period))
        runs = [[dict(zip(("start", "length", "period"), run)) for run in of_text.get(n, [])] for n in range(len(texts))]
        return [runs, [b" ".join(collapse(words, of_text[n]) if n in of_text else words).decode() for n, words in enumerate(split)]]

    return per_text(docs, f"runs {RUNS}, collapsed string", lambda: find, id_col, text_col)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    dropped = np.cumsum(edges[:-1]) > 0
    return [word for word, gone in zip(words, dropped.tolist()) if not gone]
