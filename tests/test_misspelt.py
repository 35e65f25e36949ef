"""Names one typing error apart, on small rows and against plain comparison of all pairs."""

import os
import random

from encore.operators.misspelt import near_names, suggest_misspelt_artists, with_equal_half


def suggest(spark, names, plays, aliases=(), **kwargs):
    result = suggest_misspelt_artists(
        spark.createDataFrame(names, "artist_id INT, name STRING"),
        spark.createDataFrame([(1, a, n) for a, n in plays], "user_id INT, artist_id INT, play_count INT"),
        spark.createDataFrame(list(aliases), "bad_id INT, good_id INT"),
        **kwargs,
    )
    return {row["bad_id"]: tuple(row)[1:] for row in result.collect()}


def near(a: str, b: str) -> bool:
    """Whether one insertion, removal or replacement turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_error_whatever_case_and_accent_encoding(spark):
    names = [
        (1, "Sigur Rós Band"), (2, "sigur  rós bandd"), (3, "Sigur Ros Band"), (4, "SIGUR RÓS BAND"),
        (5, "Short"), (6, "Shorts"), (7, "Far from all others"), (8, None), (9, "  "),
    ]
    got = suggest(spark, names, [(1, 9), (2, 4), (3, 4), (5, 1), (6, 5)], [(2, 1)])
    assert got == {
        2: (1, names[1][1], names[0][1], 4, 9, True),
        3: (1, names[2][1], names[0][1], 4, 9, False),
        4: (2, names[3][1], names[1][1], 0, 4, False),
    }


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    names = [(i, "".join(draw.choices("ab", k=draw.randint(3, 6)))) for i in range(120)]
    plays = {i: draw.randint(0, 9) for i, _ in names}
    got = suggest(spark, names, plays.items(), min_length=4)
    kept = [(i, n) for i, n in names if len(n) >= 4]
    expected = {}
    for i, name in kept:
        others = [(-plays[j], j) for j, other in kept if near(name, other)]
        if others and -min(others)[0] > plays[i]:
            expected[i] = min(others)[1]
    assert expected and {i: row[0] for i, row in got.items()} == expected


def test_no_names(spark):
    assert suggest(spark, [], []) == {}


def test_long_names_are_not_copied_for_each_character(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: sum(os.path.getsize(f) for f in files.getAllFiles().mkString("\n").split("\n") if f.endswith(".data") and os.path.exists(f))
    # Names made up for this test; two of them are near each other.
    long = "".join(random.Random(3).choices("abcdefgh", k=3000))
    best = spark.createDataFrame([(long, 1, 5), (long[:1500] + "x" + long[1500:], 2, 9), (long[::-1], 3, 1)], "key STRING, artist_id INT, plays BIGINT")
    before = shuffled()
    assert [tuple(row)[1:] for row in near_names(best).orderBy("good_id").collect()] == [(1, 5), (2, 9)]
    assert shuffled() - before < 600_000  # 6,000 cuts, of 3,000 characters each
    assert [row["artist_id"] for row in with_equal_half(best).orderBy("artist_id").collect()] == [1, 2]
