"""The most played artists with their names, on small rows."""

from encore.operators.activity import artist_totals, heavy_users, top_artists_named

PLAYS = [(1, 10, 5), (2, 10, 2), (1, 11, 7), (3, 12, 9), (3, 13, 1)]


def test_top_artists_have_totals_names_and_a_fixed_order(spark):
    plays = spark.createDataFrame(PLAYS, "user_id INT, artist_id INT, play_count INT")
    names = spark.createDataFrame([(10, "Echo"), (12, "Nova"), (13, "Rest")], "artist_id INT, name STRING")
    got = sorted(tuple(r) for r in top_artists_named(plays, names, 3).collect())
    assert got == [(1, 12, 9, "Nova"), (2, 10, 7, "Echo"), (3, 11, 7, None)]


def test_every_user_is_heavy_without_a_threshold(spark):
    plays = spark.createDataFrame(PLAYS, "user_id INT, artist_id INT, play_count INT")
    assert {r["user_id"] for r in heavy_users(plays, min_share=0).collect()} == {1, 2, 3}


def test_plays_are_summed_before_aliases_are_joined(spark, capsys):
    plays = spark.createDataFrame(PLAYS, "user_id INT, artist_id INT, play_count INT")
    aliases = spark.createDataFrame([(10, 12), (13, 99)], "bad_id INT, good_id INT")
    totals = artist_totals(plays, aliases)
    assert {tuple(r) for r in totals.collect()} == {(12, 3, 16), (11, 1, 7), (99, 1, 1)}
    totals.explain("simple")
    above, below = capsys.readouterr().out.split("Join", 1)
    assert "Aggregate" in above and "sum(cast(play_count" in below
