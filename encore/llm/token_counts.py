"""Token counts under a byte-level BPE vocabulary, without producing tokens."""

from __future__ import annotations

import heapq
import json
from functools import cache
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import Memo, per_text

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SPACE_RUN = regex.compile(r" \s")


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["model"]["merges"]]
        number = {s: i for i, s in enumerate(dict.fromkeys([*_byte_symbols(), *(a + b for a, b in merges)]))}
        self.symbol_of_byte = [number[s] for s in _byte_symbols()]
        self.rank = {number[a] << 32 | number[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [number[a + b] for a, b in merges]
        self.pieces = regex.compile(PIECES)
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces_known = Memo(self.merged_length)
        self.words_known = Memo(lambda word: self._piecewise(" " + word))

    def merged_length(self, piece: str) -> int:
        """Symbols left after all merges: the symbols at first, less one per merge.

        A heap holds the adjacent pairs that can merge, lowest rank and leftmost first,
        and a linked list the symbols, so a piece of n bytes takes n log n steps. An
        entry is stale, and skipped, once the pair at its place has another rank.
        """
        symbols = [self.symbol_of_byte[b] for b in piece.encode()]
        size = count = len(symbols)
        rank_of, merged = self.rank.get, self.merged
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        heap = [rank * size + i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), size)
            if ranks[i] != rank:
                continue
            gone = after[i]
            symbols[i], after[i], ranks[gone], ranks[i] = merged[rank], after[gone], -1, -1
            count -= 1
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size:
                    ranks[left] = rank_of(symbols[left] << 32 | symbols[right], -1)
                    if ranks[left] >= 0:
                        heapq.heappush(heap, ranks[left] * size + left)
        return count

    def _piecewise(self, text: str) -> int:
        return sum(map(self.pieces_known.__getitem__, self.pieces.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it is one token.

        A space before a sign that is not white space always begins a piece, so such a
        text is counted word by word; one with longer runs of white space goes through
        the pattern as a whole.
        """
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            if part.endswith(" ") or SPACE_RUN.search(part):
                total += self._piecewise(part)
            else:
                first, *words = part.split(" ")
                total += self._piecewise(first) + sum(map(self.words_known.__getitem__, words))
        return total


@cache
def merge_counter(vocabulary: str) -> MergeCounter:
    """One per vocabulary and Python process, so its memory of frequent words outlives a task."""
    return MergeCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, n_bytes, n_tokens, over_limit)``, one per input row.

    ``vocabulary_path`` is a tokenizer file of kind byte-level BPE. Spark's driver reads it
    and ships it to the tasks. ``over_limit`` tells texts of more than ``limit``
    tokens. Null and empty texts have no tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def prepare():
        count = merge_counter(vocabulary.value).count
        return lambda texts: [[len(t) for t in texts], [count(t.decode()) for t in texts]]

    counted = per_text(docs, "n_bytes long, n_tokens long", prepare, id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
