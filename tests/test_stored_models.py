"""Recommendations from factor tables, fold-in, Gini and alias suggestions, on small rows."""

import tempfile

import numpy as np
import pytest
from encore.operators.top_k import top_k_all_users
from encore.plans import inputs, models

FACTORS = "id INT, features ARRAY<DOUBLE>"


def test_unplayed_top_k_matches_brute_force_with_ties(spark):
    random = np.random.default_rng(5)
    users = [(i, [float(x) for x in random.integers(-2, 3, 2)]) for i in range(23)]
    items = [(i * 3, [float(x) for x in random.integers(-2, 3, 2)]) for i in range(17)]
    played = {(int(u), int(i) * 3) for u, i in random.integers(0, 17, (90, 2))} | {(22, i) for i, _ in items}
    rows = [*played, *list(played)[:20], (1, 1000), (99, 3)]
    got = top_k_all_users(
        spark.createDataFrame(users, FACTORS), spark.createDataFrame(items, FACTORS), 4, 6, spark.createDataFrame(rows, "user_id INT, artist_id INT")
    )
    expected = set()
    for u, x in users:
        ranked = sorted((-float(np.dot(x, y)), i) for i, y in items if (u, i) not in played)[:4]
        expected |= {(u, n + 1, i, -score) for n, (score, i) in enumerate(ranked)}
    assert {tuple(r) for r in got.collect()} == expected


def test_stored_factors_are_used_without_a_new_fit(spark, sf0001, monkeypatch):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = models.recommend_from_stored_model(spark, sf0001, tables=tables).collect()
    monkeypatch.setattr(models, "fit", None)
    again = models.recommend_from_stored_model(spark, sf0001, tables=tables).collect()
    assert sorted(first) == sorted(again)
    users = inputs.canonical_plays(spark, sf0001).select("user_id").distinct().count()
    assert len(first) == 5 * users


def test_the_best_model_is_published_whole(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = models.publish_best_model(spark, sf0001, grid=((5, 1.0, 1.0), (5, 1.0, 40.0)), tables=tables).first()
    canonical = inputs.canonical_plays(spark, sf0001)
    assert row["users"] == canonical.select("user_id").distinct().count()
    assert row["artists"] == canonical.select("artist_id").distinct().count()
    assert {len(r["features"]) for r in spark.read.parquet(f"{tables}/best_model/user_factors").collect()} == {row["rank"]}
