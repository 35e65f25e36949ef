"""Keep, drop and fail rules of the three line loaders."""

import pytest

from encore.sources.aliases import load_aliases, rejected_alias_lines
from encore.sources.artists import load_artists, rejected_artist_lines
from encore.sources.audit import load_audit_by_file
from encore.sources.plays import invalid_play_lines, load_plays
from helpers import lines


def test_play_lines_that_load(spark):
    got = load_plays(lines(spark, ["1 10 3", "1 10 3 ", "+2 11 -4", "00042 +007 0", "-2147483648 2147483647 1"]))
    assert sorted(tuple(r) for r in got.collect()) == [
        (-2147483648, 2147483647, 1),
        (1, 10, 3),
        (1, 10, 3),
        (2, 11, -4),
        (42, 7, 0),
    ]


@pytest.mark.parametrize(
    "bad",
    ["1  10 3", " 1 10 3", "1 10", "1 10 3 9", "", "1 10 1.5", "1 2147483648 3", "1\t10 3", "1 10 3\r", "a b c"],
)
def test_each_malformed_play_line_fails_the_load(spark, bad):
    with pytest.raises(Exception, match="malformed play line"):
        load_plays(lines(spark, ["1 10 3", bad])).collect()


def test_invalid_play_lines_lists_exactly_the_bad_ones(spark):
    texts = ["1 10 3", "1 10 3   ", "1  10 3", "", "9 9 99999999999", "x 1 2"]
    got = sorted(r["line_no"] for r in invalid_play_lines(lines(spark, texts)).collect())
    assert got == [3, 4, 5, 6]


def test_artist_lines(spark):
    texts = [
        "10\tAlpha",
        "11\t  Beta \t",
        "12\tGam\tma",
        "13\t",
        "14",
        "x\tName",
        " 15\tName",
        "\tName",
        "",
        "16\t\x0b\x0c\r Zeta  \r",
        "+17\tÉcho",
        "2147483648\tBig",
    ]
    df = lines(spark, texts)
    got = sorted(tuple(r) for r in load_artists(df).collect())
    assert got == [(10, "Alpha"), (11, "Beta"), (12, "Gam\tma"), (13, ""), (16, "Zeta "), (17, "Écho")]
    reasons = {r["line_no"]: r["reason"] for r in rejected_artist_lines(df).collect()}
    assert reasons == {5: "no_tab", 6: "bad_id", 7: "bad_id", 8: "bad_id", 9: "no_tab", 12: "bad_id"}
    assert len(got) + len(reasons) == len(texts)


def test_alias_lines_load_and_skip(spark):
    df = lines(spark, ["1\t2", "3\t 4 ", "5\t5", "\t6", "", "+8\t\t9\r"])
    got = sorted((r["bad_id"], r["good_id"], r["line_no"]) for r in load_aliases(df).collect())
    assert got == [(1, 2, 1), (3, 4, 2), (5, 5, 3), (8, 9, 6)]
    assert sorted(r["line_no"] for r in rejected_alias_lines(df).collect()) == [4, 5]


@pytest.mark.parametrize("bad", ["7", "8\t", "x\t9", "1\t2\t3", " 1\t2", "1\t2.5"])
def test_each_malformed_alias_line_fails(spark, bad):
    with pytest.raises(Exception, match="malformed alias line"):
        load_aliases(lines(spark, ["1\t2", bad])).collect()


def test_audit_counts_every_line_once(spark):
    plays = lines(spark, ["1 2 3", "bad"], "p/0.txt")
    artists = lines(spark, ["1\tA", "noTab"], "a/0.txt")
    aliases = lines(spark, ["1\t2", ""], "l/0.txt")
    got = sorted(tuple(r) for r in load_audit_by_file(plays, artists, aliases).collect())
    assert got == [("aliases", "l/0.txt", 2, 1, 1), ("artists", "a/0.txt", 2, 1, 1), ("plays", "p/0.txt", 2, 1, 1)]
