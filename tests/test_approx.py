"""Approximate statistics stay inside their stated error bounds."""

from pyspark.sql import functions as F

from encore.operators import activity, approx
from encore.plans import inputs


def test_error_bounds(spark, sf001):
    plays = inputs.canonical_plays(spark, sf001).checkpoint()
    exact = activity.artist_listener_counts(plays).select("artist_id", "listeners")
    est = approx.approx_artist_listeners(plays)
    joined = exact.join(est, "artist_id", "full_outer")
    assert joined.filter(F.col("listeners").isNull() | F.col("listeners_est").isNull()).count() == 0
    rel = joined.select(
        "listeners", (F.abs(F.col("listeners_est") - F.col("listeners")) / F.col("listeners")).alias("rel")
    )
    assert rel.filter((F.col("listeners") < 100) & (F.col("rel") > 0)).count() == 0
    n = rel.count()
    assert rel.filter(F.col("rel") > 0.05).count() <= 0.01 * n
    assert rel.filter(F.col("rel") > 0.20).count() == 0

    d = approx.approx_distinct_artists(plays).first()
    true_artists = plays.select("artist_id").distinct().count()
    true_users = plays.select("user_id").distinct().count()
    assert abs(d["artists_est"] - true_artists) <= 0.02 * true_artists
    assert abs(d["users_est"] - true_users) <= 0.02 * true_users

    totals = [r["t"] for r in plays.groupBy("user_id").agg(F.sum("play_count").alias("t")).collect()]
    users = len(totals)
    for row in approx.approx_user_play_quantiles(plays).collect():
        below = sum(1 for t in totals if t < row["value"])
        at_most = sum(1 for t in totals if t <= row["value"])
        assert below <= (row["q"] + 0.01) * users and at_most >= (row["q"] - 0.01) * users

    counts = {r["artist_id"]: r["play_rows"] for r in activity.artist_totals(plays).collect()}
    top = approx.approx_top_artists(plays).collect()
    total_rows = sum(counts.values())
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r["rows_est"] - counts[r["artist_id"]]) <= 0.001 * total_rows
    twentieth = sorted(counts.values(), reverse=True)[19]
    returned = {r["artist_id"] for r in top}
    assert all(a in returned for a, c in counts.items() if c > twentieth + 0.002 * total_rows)
