"""Alias resolution rules and the alias reports."""

from encore.operators.aliases import (
    alias_chain_lengths,
    alias_conflicts,
    alias_cycles,
    canonicalize_plays,
    resolve_aliases,
    unresolved_alias_chains,
)
from helpers import positioned

SCHEMA = "bad_id INT, good_id INT, file_name STRING, line_no BIGINT"


def edges(spark, pairs, file_name="a/0000.txt"):
    return positioned(spark, [(b, g, file_name, i + 1) for i, (b, g) in enumerate(pairs)], SCHEMA)


def test_fixture_map(spark):
    df = edges(spark, [(1, 2), (2, 3), (3, 4), (5, 5), (6, 7), (7, 6), (8, 9), (8, 10), (11, 12), (11, 11)])
    got = dict((r["bad_id"], r["good_id"]) for r in resolve_aliases(df).collect())
    assert got == {1: 3, 2: 4, 3: 4, 6: 6, 7: 7, 8: 10, 11: 12}


def test_later_file_wins_over_higher_line_number(spark):
    early = [(1, 2, "a/0000.txt", 50)]
    late = [(1, 3, "a/0001.txt", 1)]
    df = positioned(spark, early + late, SCHEMA)
    assert [tuple(r) for r in resolve_aliases(df).collect()] == [(1, 3)]


def test_canonicalize_keeps_rows_unmerged(spark):
    amap = positioned(spark, [(2, 4), (3, 4)], "bad_id INT, good_id INT")
    plays = positioned(spark, [(1, 2, 5), (1, 3, 7), (1, 99, 1)], "user_id INT, artist_id INT, play_count INT")
    got = sorted(tuple(r) for r in canonicalize_plays(plays, amap).collect())
    assert got == [(1, 4, 5), (1, 4, 7), (1, 99, 1)]


def test_reports(spark):
    df = edges(spark, [(1, 2), (2, 3), (3, 4), (6, 7), (7, 6), (8, 9), (8, 10), (8, 9), (5, 5)])
    assert sorted(tuple(r) for r in alias_cycles(df).collect()) == [(6, 7), (7, 6)]
    assert sorted(tuple(r) for r in unresolved_alias_chains(df).collect()) == [(1, 3, 4)]
    assert [tuple(r) for r in alias_conflicts(df).collect()] == [(8, 2, 3, 9)]


def test_chain_lengths_long_chains_and_cycles(spark):
    chain = [(100 + i, 101 + i) for i in range(40)]
    cycle = [(1, 2), (2, 3), (3, 1)]
    into_cycle = [(9, 1), (10, 9)]
    df = edges(spark, chain + cycle + into_cycle)
    got = {r["bad_id"]: (r["final_id"], r["hops"]) for r in alias_chain_lengths(df).collect()}
    for i in range(40):
        assert got[100 + i] == (140, 40 - i)
    for node in (1, 2, 3, 9, 10):
        assert got[node] == (None, None)
