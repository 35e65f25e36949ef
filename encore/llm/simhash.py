"""Near-duplicate documents by SimHash fingerprints and covering hashing."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.texts import per_text

BITS = 64
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint of the text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is set
    if it is set in more than half of the shingle hashes. A text with fewer words
    than a shingle has one shingle, a text without words the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.frombuffer(b"".join([digest(join(s), HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start : start + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer."""

    def prepare():
        return lambda texts: [np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return per_text(docs, "fingerprint long", prepare, id_col, text_col)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` bit positions, one leaves all of them out.

    Each position gets a non-zero vector of radius + 1 bits, and each non-zero
    vector v makes a mask of the positions whose vectors have an odd overlap with
    v. Some v is orthogonal to any ``radius`` given vectors, so two fingerprints
    that differ in at most that many bits agree under at least one mask.
    """
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _variants(value: Column, masks: list[int], combine) -> Column:
    constants = F.array(*(F.lit(_signed(m)).cast("long") for m in masks))
    return F.transform(constants, lambda mask: combine(value, mask))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges between fingerprints whose components are those of all pairs within ``max_bits``.

    ``prints`` has one column of distinct fingerprints; ``max_bits`` is even. Each covering
    mask makes a table of buckets, and fingerprints are compared within the buckets that hold
    several. There they can only differ in the bits that the mask leaves out, and two are within
    ``max_bits`` exactly if some value lies within half that distance of both. So each is sent to
    the values around it in its bucket, and all that meet at a value are linked to the smallest
    there. Work is linear in the fingerprints, however many share a bucket, and no pairs are listed.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    value = F.col("fingerprint")
    masks = covering_masks(max_bits)
    buckets = prints.select(value, F.posexplode(_variants(value, masks, lambda x, mask: x.bitwiseAND(mask))).alias("mask", "bucket"))
    shared = buckets.groupBy("mask", "bucket").agg(F.min(value).alias("a"), F.max(value).alias("b")).where("a <> b").select("mask", "bucket")
    candidates = buckets.join(shared, ["mask", "bucket"], "left_semi").select("mask", value).checkpoint()
    sizes = range(max_bits // 2 + 1)
    flips = [[sum(bits) for n in sizes for bits in combinations([1 << i for i in range(BITS) if not mask >> i & 1], n)] for mask in masks]
    around = reduce(
        DataFrame.union,
        (
            candidates.where(F.col("mask") == n).select("mask", value, F.explode(_variants(value, around_it, lambda x, flip: x.bitwiseXOR(flip))).alias("centre"))
            for n, around_it in enumerate(flips)
        ),
    )
    met = around.groupBy("mask", "centre").agg(F.min(value).alias("least"), F.max(value).alias("most")).where("least <> most")
    return around.join(met, ["mask", "centre"]).where(value != F.col("least")).select(value, "least").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)``, one per input row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id reachable over links, the document's own
    included. Null and wordless texts have fingerprint 0 and are linked like any
    others. Null ids stay null and never become a component id unless all ids of
    the component are null. Copies are merged before any comparison.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    members = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    owners = members.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(owners, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
