"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from encore.llm.texts import ROWS_AT_ONCE, WordTable

ID_BYTES = 4
#: Words whose ids a task remembers, in about 120 MB.
KNOWN_WORDS = 500_000


class WordEncoder:
    """Token ids of texts, for a tokenizer that lower-cases and never joins text across white space.

    Ids are little-endian unsigned 32-bit integers. New words go through the tokenizer in
    one call, in lower case and without a closing comma or full stop.
    """

    SEPARATOR = "\x01"

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer, self.table = Tokenizer.from_str(vocabulary), WordTable(self._ids_of_words, KNOWN_WORDS)
        (self.separator,) = self._ids(self.SEPARATOR).tolist()
        self.closing = {sign: self._ids(sign.decode()).tobytes() for sign in (b",", b".")}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        known, found, stems = self.table.known, {}, {}
        for word in words:
            if b"<|" in word or b"\x01" in word:  # perhaps a special token's string, or the separator
                found[word] = self._ids(word.decode()).tobytes()
                continue
            stem = word.lower()
            sign = stem[-1:] if stem[-1:] in self.closing and stem[-2:-1].isalpha() else b""
            stems[word] = (stem[:-1], self.closing[sign]) if sign else (stem, b"")
        new = list({stem for stem, _ in stems.values() if stem not in known})
        if new:
            ids = self._ids(f" {self.SEPARATOR} ".join([w.decode() for w in new]))
            ends = np.flatnonzero(np.append(ids, self.separator) == self.separator).tolist()
            flat, starts = ids.tobytes(), [0, *(end + 1 for end in ends)]
            known.update((w, flat[a * ID_BYTES : b * ID_BYTES]) for w, a, b in zip(new, starts, ends))
        return [known[stems[w][0]] + stems[w][1] if w in stems else found[w] for w in words]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return self.table.join([t.split() for t in texts])

    def forget(self) -> None:
        """Free the memory of words, which an idle Python process would keep from the tasks of others."""
        self.table.known.clear()


@cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """One per vocabulary and Python process, so the vocabulary is read once."""
    return WordEncoder(vocabulary)


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that finds the tightest fit.

    Leaf c holds the open windows with c free places; an inner node tells whether
    any leaf below it has one.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, free: int) -> None:
        node = self.leaves + free
        self.any[node] = bool(self.windows[free])
        while node > 1:
            node //= 2
            now = self.any[2 * node] | self.any[2 * node + 1]
            if self.any[node] == now:
                break
            self.any[node] = now

    def add(self, window: int, free: int) -> None:
        self.windows[free].append(window)
        if len(self.windows[free]) == 1:
            self._mark(free)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, free places) of a tightest window that fits."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # climb until there is something to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        free = node - self.leaves
        window = self.windows[free].pop()
        if not self.windows[free]:
            self._mark(free)
        return window, free


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, placed in decreasing order of length."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        window[i], free = found
        offset[i] = capacity - free
        if free > length:
            open_windows.add(found[0], free - length)
    return window, offset


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 4096,
    group_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``, one per piece.

    A document's tokens, closed by ``end_id``, are first cut into full windows of
    ``capacity``; the rest of each goes to the tightest open window, longest rest first.
    A piece holds ``length`` tokens of its document from ``start`` on and lies at
    ``offset`` of sequence ``sequence_id``; ``ids`` are its tokens as little-endian
    unsigned 32-bit integers. Pieces of a sequence follow each other without gaps.

    Every task packs its own rows in groups of about ``group_tokens`` tokens, which
    bounds its memory; nothing is shuffled. Null and empty texts are the end token
    alone. Packing follows the order of the input's rows, so read them from a stored
    table: a repeated task then packs them alike.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))
    columns = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *StructType.fromDDL(columns).fields])
    end, width = np.array([end_id], "<u4").tobytes(), capacity * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fields = word_encoder(vocabulary.value), to_arrow_schema(schema)
        next_id = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        waiting = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            doc, start, ids, doc_tokens = (list(x) for x in zip(*pieces))
            lengths = np.array([len(x) // ID_BYTES for x in ids], np.int64)
            window, offset = best_fit(lengths, capacity)
            order = np.lexsort((offset, window))
            for rows in np.array_split(order, len(order) // 2000 + 1):
                take = lambda values: [values[i] for i in rows.tolist()]
                columns = [take(doc), take(start), lengths[rows], take(doc_tokens), window[rows] + next_id, offset[rows], take(ids)]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields)
            next_id += int(window.max()) + 1

        try:
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(first, ROWS_AT_ONCE)
                    encoded = encoder.encode([t or b"" for t in part.column(1).to_pylist()])
                    for doc, ids in zip(part.column(0).to_pylist(), encoded):
                        ids += end
                        pieces.extend((doc, k // ID_BYTES, ids[k : k + width], len(ids) // ID_BYTES) for k in range(0, len(ids), width))
                        waiting += len(ids) // ID_BYTES
                    if waiting >= group_tokens:
                        yield from packed()
                        pieces, waiting = [], 0
            if pieces:
                yield from packed()
        finally:
            encoder.forget()

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)
