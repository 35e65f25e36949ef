"""Sharding documents with a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A shard's place and weight in the tree.
Leaf = tuple[str, str, int, float]


def regular_tree(regions: int, racks: int, shards: int) -> list[Leaf]:
    """Equal shards, numbered from 0: so many regions, racks in each, and shards in each rack."""
    size = prod((regions, racks, shards))
    return [(f"region{n // (racks * shards)}", f"rack{n // shards}", n, 1.0) for n in range(size)]


def with_shard(rows: DataFrame, tree: list[Leaf], name: str) -> DataFrame:
    """Add column ``name``: a weighted draw among regions, then that region's racks, then that rack's shards.

    In each draw, node i gets -log(u) / weight, where u is uniform and hashed from the
    document's id and the node alone, and the smallest wins. So each node wins in
    proportion to its weight, and one that gains weight only draws documents to itself:
    changed weights move documents only into, out of and within the subtrees that they
    belong to. A null id has a shard like any other.
    """
    below: dict[str, dict[str, float]] = {}
    for region, rack, shard, weight in tree:
        for path, node in (("", region), (region, rack), (f"{region}/{rack}", str(shard))):
            nodes = below.setdefault(path, {})
            nodes[node] = nodes.get(node, 0.0) + weight
    node = lambda name, weight: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
    choices = F.create_map(*(x for path, nodes in below.items() for x in (F.lit(path), F.array(*(node(*n) for n in nodes.items())))))

    def draw(path: Column) -> Column:
        def time(node: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", path, node["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            return F.struct((-F.log(uniform) / node["weight"]).alias("time"), node["name"].alias("name"))

        return F.array_min(F.transform(F.element_at(choices, path), time))["name"]

    return (
        rows.withColumn("region", draw(F.lit("")))
        .withColumn("rack", F.concat_ws("/", "region", draw(F.col("region"))))
        .withColumn(name, draw(F.col("rack")).cast("int"))
        .drop("region", "rack")
    )


def shard_documents(
    docs: DataFrame, tree: list[Leaf], grown: list[Leaf], rows_per_chunk: int = 50_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``(doc_id, size, text_crc32, shard, slot, grown_shard)``, one per input row.

    ``size`` is the text's UTF-8 bytes plus 16 for its record, ``slot`` numbers the rows
    of a shard from 0 without gaps, and ``grown_shard`` is the shard under the tree
    ``grown``. Slots are numbered in chunks of about ``rows_per_chunk`` rows, each with
    the number of rows in earlier chunks added, so no task holds a whole shard. A null
    text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = docs.count() // (rows_per_chunk * len(tree)) + 1
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(chunks))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = with_shard(sized, tree, "shard").withColumn("chunk", chunk)
    counts = with_shard(docs.select(F.col(id_col).alias("doc_id")), tree, "shard").withColumn("chunk", chunk).groupBy("shard", "chunk").count()
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    placed = rows.withColumn("inside", inside).join(offsets, ["shard", "chunk"])
    return with_shard(placed, grown, "grown_shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot"), "grown_shard"
    )
