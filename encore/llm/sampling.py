"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values that a sample is a share of; so many that the share of a few rows among billions isn't rounded to none.
HASHES = 1 << 62


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def hashed_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key``; all rows if there are fewer.

    The same rows are chosen again on every run and partitioning.
    """
    share = min(1.0, 0.95 * max_rows / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(key), F.lit(HASHES)) < int(share * HASHES))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Rows ``(doc_id, text, <label_col>)`` of at most about ``max_rows`` labelled documents.

    Labels are sampled before the join, so only that many are broadcast and texts
    are never shuffled.
    """
    chosen = hashed_sample(labels.where(F.col(label_col).isNotNull()).select("doc_id", label_col), "doc_id", max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
