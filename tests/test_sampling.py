"""Negative sampling follows the sequential rule exactly."""

import re

from pyspark.sql import functions as F
from encore.operators import sampling
from encore.operators.ordering import dense_index
from encore.operators.sampling import sample_negatives


def test_chunked_position_counts_across_chunks(spark):
    from encore.operators.ordering import chunked_position

    rows = [(0, j) for j in range(0, 300, 3)] + [(1, j) for j in (5, 2, 900)]
    df = spark.createDataFrame(rows, "user_id INT, j BIGINT")
    got = {(r["user_id"], r["j"]): r["pos"] for r in chunked_position(df, "user_id", "j", "pos", 7).collect()}
    for g in (0, 1):
        ordered = sorted(j for u, j in rows if u == g)
        assert [got[(g, j)] for j in ordered] == list(range(1, len(ordered) + 1))


def test_dense_index_is_ascending_and_gapless(spark):
    ids = [5, -3, 70000, 65536, 65535, 1 << 20, 5, 9]
    df = spark.createDataFrame([(i,) for i in ids], "artist_id INT")
    got = sorted((r["idx"], r["artist_id"]) for r in dense_index(df, "artist_id").collect())
    assert got == list(enumerate(sorted(set(ids))))


def test_batched_samples_match_single_draws(spark):
    held = [(1, 100), (2, 105), (2, 106)] + [(3, a) for a in range(100, 120)]
    held_df = spark.createDataFrame(held, "user_id INT, artist_id INT")
    catalog = spark.createDataFrame([(a,) for a in range(100, 140)], "artist_id INT")
    batched = sample_negatives(held_df, catalog, seed=11, samples=3, chunk=8).collect()
    for s in range(3):
        single = sorted(tuple(r) for r in sample_negatives(held_df, catalog, seed=11 + s, chunk=8).collect())
        assert sorted((r["user_id"], r["artist_id"]) for r in batched if r["sample"] == s) == single


def test_draws_are_uniform_over_the_catalogue(spark):
    # 400 users with one held-out artist each over a 1,000-artist catalogue:
    # accepted draws should spread evenly over catalogue deciles.
    held = spark.createDataFrame([(u, 1000 + (u * 7) % 1000) for u in range(400)], "user_id INT, artist_id INT")
    catalog = spark.createDataFrame([(1000 + a,) for a in range(1000)], "artist_id INT")
    counts = [0] * 10
    negs = sample_negatives(held, catalog, seed=21).collect()
    for r in negs:
        counts[(r["artist_id"] - 1000) // 100] += 1
    expected = len(negs) / 10
    chi2 = sum((c - expected) ** 2 / expected for c in counts)
    assert len(negs) == 400
    assert chi2 < 27.9  # 99.9th percentile of chi-square with 9 degrees of freedom


def test_kept_tables_are_not_sent_through_the_driver(spark, monkeypatch):
    joins = []

    def watched(step):
        def run(*args):
            rows = step(*args)
            joins.append(re.search(r"\w+Join", rows._jdf.queryExecution().executedPlan().toString())[0])
            return rows

        return run

    for name in ("draw_from_catalog", "first_accepted"):
        monkeypatch.setattr(sampling, name, watched(getattr(sampling, name)))
    held = spark.range(200).selectExpr("cast(id % 20 as int) as user_id", "cast(id as int) as artist_id")
    assert sample_negatives(held, held.select("artist_id")).count() == 200
    assert set(joins) == {"SortMergeJoin"}


def test_only_bucket_offsets_are_broadcast(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # the side is then not left to the sizes that Spark sees
    try:
        indexed = dense_index(spark.range(5_000).select((F.col("id") * 300).cast("int").alias("artist_id")), "artist_id")
        assert [r["idx"] for r in sorted(indexed.collect())] == list(range(5_000))
        plan = indexed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BuildRight" in plan and "BuildLeft" not in plan
