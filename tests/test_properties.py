"""Properties that hold for any input (Hypothesis-generated small tables)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators.aliases import canonicalize_plays, resolve_aliases
from encore.operators.sampling import sample_negatives
from encore.operators.split import split_plays, stored_split

ids = st.integers(1, 12)
plays_st = st.lists(st.tuples(ids, ids, st.integers(-3, 50)), min_size=1, max_size=40)
aliases_st = st.lists(st.tuples(ids, ids), max_size=15)
PLAYS = "user_id INT, artist_id INT, play_count INT"


@settings(max_examples=6, deadline=None)
@given(plays_st, aliases_st)
def test_canonicalization_keeps_rows_and_plays(spark, plays, edges):
    p = spark.createDataFrame(plays, PLAYS)
    a = spark.createDataFrame(
        [(b, g, "a/0.txt", i + 1) for i, (b, g) in enumerate(edges)],
        "bad_id INT, good_id INT, file_name STRING, line_no BIGINT",
    )
    out = canonicalize_plays(p, resolve_aliases(a))
    row = out.agg(F.count(F.lit(1)).alias("n"), F.sum("play_count").alias("t")).first()
    assert row["n"] == len(plays) and row["t"] == sum(c for _, _, c in plays)
    users = sorted(r["user_id"] for r in out.collect())
    assert users == sorted(u for u, _, _ in plays)


@settings(max_examples=5, deadline=None)
@given(plays_st, st.integers(1, 7))
def test_split_is_a_reproducible_partition(spark, plays, parts):
    rows = [(u, a, c, "p/0.txt", i + 1) for i, (u, a, c) in enumerate(plays)]
    df = spark.createDataFrame(rows, PLAYS + ", file_name STRING, line_no BIGINT")
    one = sorted(tuple(r) for r in split_plays(df, 0.3, seed=4).collect())
    other = sorted(tuple(r) for r in split_plays(df.repartition(parts), 0.3, seed=4).collect())
    assert one == other
    assert sorted(r[:5] for r in one) == sorted(rows)
    assert {r[5] for r in one} <= {"train", "validation"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=30))
def test_negatives_avoid_held_out_artists(spark, held):
    df = spark.createDataFrame(held, "user_id INT, artist_id INT")
    catalog = spark.createDataFrame([(a,) for a in range(1, 16)], "artist_id INT")
    negs = sample_negatives(df, catalog, seed=2, chunk=4).collect()
    own = set(held)
    assert all((r["user_id"], r["artist_id"]) not in own for r in negs)
    quota = {u: len({a for uu, a in own if uu == u}) for u, _ in own}
    for u in quota:
        assert sum(1 for r in negs if r["user_id"] == u) <= quota[u]


def test_split_fraction_within_tolerance(spark, sf001):
    import math

    from encore.plans import inputs

    tagged = split_plays(inputs.canonical_plays(spark, sf001, keep_position=True))
    rows = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("side") == "validation").cast("int")).alias("v")
    ).collect()
    groups = [(sum(r["n"] for r in rows), sum(r["v"] for r in rows))] + [(r["n"], r["v"]) for r in rows if r["n"] >= 10000]
    for n, v in groups:
        assert abs(v - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_stored_split_keeps_every_row_and_is_sorted(spark):
    rows = [(u * 7 % 5, u * 3 % 4, 1, "f", u) for u in range(40)] * 2
    tagged = split_plays(spark.createDataFrame(rows, "user_id INT, artist_id INT, play_count INT, file_name STRING, line_no INT").coalesce(2), 0.3)
    stored = stored_split(tagged)
    key = lambda r: (r["side"], r["user_id"], r["artist_id"])
    parts = stored.rdd.glom().collect()
    assert all([key(r) for r in part] == sorted(key(r) for r in part) for part in parts)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, tagged.select(stored.columns).collect()))
