"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from encore.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root above some digests, and the siblings on each one's way up."""
    proofs, members = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for leaf in members[n]:
                    proofs[leaf] += "".join(nodes[m] for m in run if m != n)
        members = [[leaf for n in run for leaf in members[n]] for run in runs]
        nodes = [digest("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], proofs


def expected_manifest(rows):
    groups = {}
    for group, doc, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(group, []).append((doc, leaf))
    subroots = {group: tree([leaf for _, leaf in leaves]) for group, leaves in groups.items()}
    root, upper = tree([subroot for subroot, _ in subroots.values()])
    return {
        doc: (leaf, subroot, root, proof + above)
        for (group, leaves), (subroot, proofs), above in zip(groups.items(), subroots.values(), upper)
        for (doc, leaf), proof in zip(leaves, proofs)
    }


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_manifest_equals_a_plain_tree(spark, depth):
    sizes = {None: 1, "a": 8, "b": 9, "é": 65, "z": 600, **{f"g{n}": 2 for n in range(9)}}
    rows = [(group, 10_000 * at + n, digest(f"{group} {n}")) for at, (group, size) in enumerate(sizes.items()) for n in range(size)]
    changed = F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn("received", changed).repartition(5)
    got = manifest.verified_manifest(leaves, "lang", "doc_id", depth=depth).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got} == expected_manifest(rows)
    assert len(got) == len(rows) and all(r["verified"] == (r["doc_id"] % 3 != 0) == (r["folded_root"] == r["root"]) for r in got)


def test_leaves_name_their_values(spark):
    row = spark.sql("SELECT 12 AS n, 'é' AS t, CAST(NULL AS STRING) AS u, '' AS e")
    assert row.select(manifest.leaf_digest(*map(F.col, row.columns))).first()[0] == digest("2:122:é-0:")


def test_manifest_of_odd_rows(spark, odd_texts):
    leaves = odd_texts.select("doc_id", "score", "text", manifest.leaf_digest(F.col("text")).alias("leaf")).withColumn("received", F.col("leaf"))
    rows = manifest.verified_manifest(leaves, "text", "doc_id").collect()
    assert len(rows) == 8 and all(r["verified"] for r in rows) and sum(r["doc_id"] is None for r in rows) == 1
    assert manifest.verified_manifest(leaves.limit(0), "score", "doc_id").count() == 0
