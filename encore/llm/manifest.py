"""Merkle manifest of a dataset: a digest of every row, one of the whole, and proofs that join them.

Rows are leaves of one tree per group, and the groups' digests are leaves of a last
tree. Each run of ARITY neighbours becomes one node until a single one is left. Trees are cut
into superblocks of ARITY ** depth leaves, so that no task ever sees a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 8
STEPS = "array<struct<left:string,right:string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself; a null as a dash."""
    text = lambda value: value.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")) for v in values)), 256)


def reduced(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """The levels of a superblock from its nodes to its own digest, in a tree of ``size`` nodes.

    A superblock that is a whole tree ends as soon as one node is left; others all
    rise by ``depth`` levels, so that they meet at the same one.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or size > ARITY**depth and len(levels) <= depth:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def steps_up(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Siblings to the left and right of a node and of each node above it, joined."""
    steps = []
    for level in levels[:-1]:
        first = place - place % ARITY
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + ARITY])))
        place //= ARITY
    return steps


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, the row's number from 0 in its tree, and ``size``, the tree's rows.

    Rows are split by range, so a large tree is numbered by many tasks; the counts of
    each tree's pieces give the numbers before them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, tree, *order).withColumn("piece", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(tree).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy(tree, "piece").agg(F.count("*").alias("n"))
    pieces = pieces.select(
        F.col(tree).alias("of"), F.col("piece").alias("at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy(tree)).alias("size")
    )
    within = ranged.withColumn("row", F.row_number().over(Window.partitionBy("piece", tree).orderBy(*order)) - 1)
    joined = within.join(pieces, F.col(tree).eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
    return joined.select(*rows.columns, (F.col("first") + F.col("row")).alias("place"), "size")


def _superblocks(nodes: DataFrame, depth: int) -> DataFrame:
    """``(tree, place, node, size)`` one storey up: each superblock's digest."""
    width = ARITY**depth

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, place, size = rows[["tree", "place", "size"]].iloc[0]
        node = reduced(rows["node"].tolist(), size, depth)[-1][0]
        return pd.DataFrame({"tree": [tree], "place": [place // width], "node": [node], "size": [-(-size // width)]})

    block = F.floor(F.col("place") / width)
    return nodes.select("tree", "place", "node", "size").groupBy("tree", block.alias("block")).applyInPandas(reduce, "tree long, place long, node string, size long")


def _joined(inner: DataFrame, outer: DataFrame, depth: int, columns: str, finish) -> DataFrame:
    """Cogroup nodes with the siblings above their superblock; ``finish`` gets each node's whole way to the root.

    A node of ``inner`` is in the superblock ``place // ARITY ** depth``, and ``outer`` has a row with the
    ``steps`` above each superblock.
    """

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = reduced(rows["node"].tolist(), rows["size"].iloc[0], depth)
        rest = [(s["left"], s["right"]) for s in above["steps"].iloc[0]]
        return finish(rows, above.iloc[0], [steps_up(levels, n) + rest for n in range(len(rows))])

    block = F.floor(F.col("place") / ARITY**depth).alias("block")
    grouped = outer.groupBy("tree", F.col("place").alias("block"))
    return inner.groupBy("tree", block).cogroup(grouped).applyInPandas(join, columns)


def _ways(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """``(tree, place, subroot, root, steps)`` of all nodes, from those of the superblocks above them."""

    def finish(rows: pd.DataFrame, top: pd.Series, ways: list) -> pd.DataFrame:
        steps = [[{"left": left, "right": right} for left, right in way] for way in ways]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "subroot": top["subroot"], "root": top["root"], "steps": steps})

    return _joined(nodes, above, depth, f"tree long, place long, subroot string, root string, steps {STEPS}", finish)


def _storeys(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes, their superblocks, those of the superblocks and so on, up to one node per tree."""
    storeys = [nodes]
    while True:
        storeys.append(_superblocks(storeys[-1], depth).checkpoint())
        if storeys[-1].where("size > 1").isEmpty():
            return storeys


def verified_manifest(
    rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf", received_col: str = "received", depth: int = 4
) -> DataFrame:
    """Rows ``(<id>, leaf, subroot, root, proof, folded_root, verified)``, one per input row.

    ``leaf`` and ``received`` are digests of each row as it was published and as it is now. Rows of
    a group are ordered by id (nulls first, then by leaf), and the groups' subroots by group (null first, then bytewise).
    ``proof`` has the siblings on the way from the leaf to the root, joined from left to right, level by
    level. ``folded_root`` is what the received digest and these siblings give, so it
    equals the root exactly if the row is unchanged. Null ids, null groups and repeated rows are
    leaves like any other; a table without rows gives none.

    Superblocks are reduced to one digest each, storey by storey, until one per group is left. Then,
    from the top down, each superblock is cogrouped with the siblings above it, reduced once more, and
    its nodes' ways to the root are completed.
    """
    leaves = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), F.col(received_col).alias("received"))
    placed = numbered(leaves, "group", ["id", "node", "received"])
    groups = numbered(placed.where("place = 0").select("group", F.lit(0).alias("all")), "all", ["group"])
    trees = groups.select(F.col("group").alias("of"), F.col("place").alias("tree")).checkpoint()
    inner = placed.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "place", "size", "node", "received", F.col("id").cast("string").alias("id")
    ).checkpoint()
    storeys = _storeys(inner, depth)
    # the subroots are the leaves of the last tree, whose own superblocks end in the root
    count = groups.select("size").first()
    subroots = storeys[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node", F.lit(count["size"] if count else 0).cast("long").alias("size"))
    upper = _storeys(subroots, depth)
    none = F.array().cast(STEPS)
    above = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("node").alias("root"), none.alias("steps"))
    for nodes in reversed(upper[:-1]):
        above = _ways(nodes, above, depth).checkpoint()
    ends = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "root", "steps")
    own = storeys[-1].select("tree", F.col("node").alias("subroot"))
    above = ends.join(own, "tree").select("tree", "place", "subroot", "root", "steps")
    for nodes in reversed(storeys[1:-1]):
        above = _ways(nodes, above, depth).checkpoint()

    def fold(rows: pd.DataFrame, top: pd.Series, ways: list) -> pd.DataFrame:
        folded = []
        for node, way in zip(rows["received"], ways):
            for left, right in way:
                node = digest(left + node + right)
            folded.append(node)
        proofs = ["".join(left + right for left, right in way) for way in ways]
        return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": top["subroot"], "root": top["root"], "proof": proofs, "folded_root": folded})

    found = _joined(inner, above, depth, "id string, leaf string, subroot string, root string, proof string, folded_root string", fold)
    return found.select(F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
