"""Laws of the whole-job model queries on the smallest data set."""

import math

import pytest
from pyspark.sql import functions as F
from encore.plans import inputs, models, profiles


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_user_report_sections(spark, small):
    report = models.user_report(spark, small).collect()
    played = sorted((r["artist_id"], r["name"]) for r in report if r["section"] == "played")
    expected = sorted(tuple(r) for r in profiles.user_played_artist_names(spark, small).collect())
    assert played == expected
    top = [r for r in report if r["section"] == "top"]
    assert len(top) == 5 and all(r["name"] is None and r["score"] is not None for r in top)
    top_ids = {r["artist_id"] for r in top}
    named = sorted((r["artist_id"], r["name"]) for r in report if r["section"] == "top_named")
    artists = inputs.artists(spark, small)
    assert named == sorted(tuple(r) for r in artists.filter(F.col("artist_id").isin(list(top_ids))).collect())


def test_recommend_for_user_names_the_top_five(spark, small):
    rows = models.recommend_for_user(spark, small).collect()
    assert rows and all(1 <= r["position"] <= 5 for r in rows)
    by_position = {}
    for r in rows:
        by_position.setdefault(r["position"], set()).add(r["score"])
    assert all(len(v) == 1 for v in by_position.values())
    scores = [next(iter(by_position[p])) for p in sorted(by_position)]
    assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_unknown_user_gets_nan_top_rows(spark, small):
    report = models.user_report(spark, small, user_id=-5).collect()
    top = [r for r in report if r["section"] == "top"]
    assert len(top) == 5 and all(math.isnan(r["score"]) for r in top)
    assert not [r for r in report if r["section"] == "played"]


def test_evaluate_recommenders_shape(spark, small):
    rows = models.evaluate_recommenders(spark, small).collect()
    base = [r for r in rows if r["model"] == "popularity"]
    als = [r for r in rows if r["model"] == "als"]
    assert len(base) == 1 and base[0]["position"] is None and base[0]["rank"] is None
    assert sorted(r["position"] for r in als) == list(range(1, 9))
    assert {(r["rank"], r["reg_param"], r["alpha"]) for r in als} == {
        (rank, reg, alpha) for rank in (5, 30) for reg in (1.0, 0.0001) for alpha in (1.0, 40.0)
    }
    ordered = sorted(als, key=lambda r: r["position"])
    keys = [(r["auc"], r["rank"], r["reg_param"], r["alpha"]) for r in ordered]
    assert keys == sorted(keys, reverse=True)
    assert all(0.0 <= r["auc"] <= 1.0 for r in rows)
