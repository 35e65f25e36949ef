"""The search over all users against scoring every artist."""

import random

import pytest

from encore.operators import top_k
from encore.operators.top_k import skipped_share, top_k_all_users

FACTORS = "id INT, features ARRAY<DOUBLE>"


def whole_factors(rng, ids, longest):
    """Made-up vectors of whole numbers, so that scores are exact and many are equal."""
    return [(i, [float(rng.randint(-n, n)) for _ in range(3)]) for i, n in ((i, rng.randint(0, longest)) for i in ids)]


def plain_top(users, artists, k, played=frozenset()):
    found = set()
    for user, vector in users:
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), artist) for artist, other in artists if (user, artist) not in played)
        found |= {(user, n, artist, -score) for n, (score, artist) in enumerate(scored[:k], 1)}
    return found


@pytest.mark.parametrize("seed,longest", [(1, 2), (2, 40)])
def test_search_equals_scoring_every_artist(spark, monkeypatch, seed, longest):
    monkeypatch.setattr(top_k, "BLOCKS_AT_ONCE", 3)
    monkeypatch.setattr(top_k, "USERS_PER_TASK", 20)
    rng = random.Random(seed)
    users, artists = whole_factors(rng, range(100), longest), whole_factors(rng, range(500, 900), longest)
    # user 0 has played everything, user 1 all but two artists, others some
    played = {(0, a) for a, _ in artists} | {(1, a) for a, _ in artists[2:]} | {(rng.randint(2, 99), rng.randint(500, 950)) for _ in range(5000)}
    factors = [spark.createDataFrame(rows, FACTORS) for rows in (users, artists)]
    assert {tuple(r) for r in top_k_all_users(*factors, k=4, block_size=30).collect()} == plain_top(users, artists, 4)
    left = top_k_all_users(*factors, k=4, block_size=30, played=spark.createDataFrame(sorted(played), "user_id INT, artist_id INT"))
    assert {tuple(r) for r in left.collect()} == plain_top(users, artists, 4, played)


def test_short_vectors_are_skipped(spark):
    rng = random.Random(3)
    artists = [(i, [rng.random() / (1 + i), rng.random() / (1 + i)]) for i in range(1000)]
    users = [(i, [rng.random(), rng.random()]) for i in range(50)]
    share = skipped_share(spark.createDataFrame(users, FACTORS), spark.createDataFrame(artists, FACTORS), k=5, block_size=50)
    assert 0.8 < share < 1


def test_a_task_keeps_only_the_best_of_all_its_blocks(spark):
    # every artist scores the same, so no block can be skipped
    users, artists = ([(i, [1.0]) for i in ids] for ids in (range(20), range(400)))
    blocks = top_k.artist_blocks(spark.createDataFrame(artists, FACTORS), 40)
    first = top_k._first_block(spark.createDataFrame(users, FACTORS), blocks, 3, None)
    assert top_k._other_blocks(first, blocks, 3, None).count() <= 20 * 3


def test_tables_without_rows(spark):
    none, one = spark.createDataFrame([], FACTORS), spark.createDataFrame([(1, [1.0])], FACTORS)
    assert top_k_all_users(none, one).count() == top_k_all_users(one, none).count() == 0
