"""Draws by weight: who is drawn, how often, and for whom."""

from collections import Counter

from encore.operators.weighted_sampling import sample_popular_negatives


def test_artists_are_drawn_by_weight(spark):
    weights = {a: w for a, w in enumerate([1, 2, 3, 50, 400, 7, 90, 1000, 30, 10])}
    own = {u: {7} if u % 2 else {4, 0, u % 10} for u in range(3000)}
    positives = spark.createDataFrame([(u, a) for u, artists in own.items() for a in artists], "user_id INT, artist_id INT")
    table = spark.createDataFrame(list(weights.items()), "artist_id INT, weight BIGINT")
    rows = [tuple(r) for r in sample_popular_negatives(positives, table, seed=3).collect()]
    assert Counter(u for u, _ in rows) == {u: len(artists) for u, artists in own.items()}
    assert not any(a in own[u] for u, a in rows)
    expected = Counter()
    for artists in own.values():
        free = sum(w for a, w in weights.items() if a not in artists)
        expected.update({a: len(artists) * w / free for a, w in weights.items() if a not in artists})
    drawn = Counter(a for _, a in rows)
    assert sum((drawn[a] - e) ** 2 / e for a, e in expected.items()) < 28  # chi-square, 9 degrees of freedom, chance 0.001
    assert sorted(rows) == sorted(tuple(r) for r in sample_popular_negatives(positives.repartition(3), table, seed=3).collect())


def test_users_with_nearly_everything(spark):
    table = spark.createDataFrame([(1, 10**12), (2, 1), (3, 1)], "artist_id INT, weight BIGINT")
    positives = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 2), (2, 3), (3, 2), (4, 9)], "user_id INT, artist_id INT")
    rows = [tuple(r) for r in sample_popular_negatives(positives, table).collect()]
    assert Counter(u for u, _ in rows) == {1: 1, 3: 1, 4: 1} and dict(rows)[1] in (2, 3) and dict(rows)[3] == 1
    assert sample_popular_negatives(positives.limit(0), table).count() == 0
