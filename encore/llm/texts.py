"""Whole texts as UTF-8 bytes, handed to Python tasks in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

ROWS_AT_ONCE = 500


def per_text(
    docs: DataFrame,
    columns: str,
    prepare: Callable[[], Callable[[list[bytes]], list]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id`` and the ``columns`` computed from its text.

    ``prepare`` runs once in each task and returns a function from a list of
    texts to one sequence of values per column. A null text arrives as ``b""``.
    Rows are never moved between partitions.
    """
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = compute([text or b"" for text in part.column(1).to_pylist()])
                arrays = [pa.array(v, type=f.type) for v, f in zip(values, list(fields)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(fields[0].type), *arrays], schema=fields)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


#: Lower-cases A-Z, keeps digits, a-z and all bytes of characters beyond ASCII, and turns the rest into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def forget_rare(known: dict) -> None:
    """Drop the newer half of a dictionary of words; the frequent ones were met first."""
    kept = list(islice(known.items(), len(known) // 2))
    known.clear()
    known.update(kept)


class Memo(dict):
    """A dictionary that computes missing values and holds at most ``limit`` of them.

    It saves repeated work on frequent words; what it forgets is computed again.
    """

    def __init__(self, compute: Callable[[bytes], object], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: bytes) -> object:
        if len(self) >= self.limit:
            forget_rare(self)
        value = self[key] = self.compute(key)
        return value


class WordTable:
    """What is known of each word, as bytes, so that a text's words join into one buffer.

    ``compute`` gets all new words of a batch of texts at once. The table holds about
    ``limit`` words.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int = 1_000_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def join(self, split: list[list[bytes]]) -> list[bytes]:
        if len(self.known) > self.limit:
            forget_rare(self.known)
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [[i for i, x in enumerate(values) if x is None] for values in found]
        if new := list({words[i] for words, missing in zip(split, gaps) for i in missing}):
            self.known.update(zip(new, self.compute(new), strict=True))
        for words, values, missing in zip(split, found, gaps):
            for i in missing:
                values[i] = self.known[words[i]]
        return list(map(b"".join, found))
