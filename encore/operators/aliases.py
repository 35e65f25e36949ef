"""Alias resolution: mapping misspelt duplicate artist ids to canonical ids.

Rules, in order: self-aliases are dropped; for each source id only its latest
line (input order: file name, then line number) is kept; a kept target that is
itself a kept source is replaced by that source's target, once.  This is one
extra hop, not a transitive closure, so ``1->2, 2->3, 3->4`` resolves to
``1->3, 2->4, 3->4`` and a two-cycle ``a->b, b->a`` maps each id to itself.

The alias table stays a table: it is joined, never collected or broadcast by
hand.  Spark broadcasts it on its own when its measured size is small and
falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.lines import input_position


def kept_alias_edges(aliases: DataFrame) -> DataFrame:
    """``(bad_id, good_id)``: the latest non-self alias line per source id."""
    return (
        aliases.filter(F.col("bad_id") != F.col("good_id"))
        .groupBy("bad_id")
        .agg(F.max_by("good_id", input_position()).alias("good_id"))
    )


def resolve_edges(edges: DataFrame) -> DataFrame:
    """One extra hop over kept edges: ``(bad_id, good_id, next_id)`` where
    ``next_id`` is the kept target and ``good_id`` the resolved one."""
    hop = edges.select(F.col("bad_id").alias("_via"), F.col("good_id").alias("_then"))
    joined = edges.join(hop, edges["good_id"] == hop["_via"], "left")
    return joined.select(
        "bad_id",
        F.coalesce(F.col("_then"), F.col("good_id")).alias("good_id"),
        F.col("good_id").alias("next_id"),
    )


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """The alias map ``(bad_id, good_id)``, one row per kept source id."""
    return resolve_edges(kept_alias_edges(aliases)).select("bad_id", "good_id")


def canonicalize_plays(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Replace each play's artist id by its mapped id; every row is kept and
    rows that now share a (user, artist) pair are not merged.

    A left equi-join on the artist id.  Hot artists (a few ids carry a large
    share of plays) sit on the streamed side, which adaptive execution may
    split; the map side has one row per key."""
    mapping = alias_map.select(F.col("bad_id").alias("artist_id"), F.col("good_id").alias("_canonical"))
    joined = plays.join(mapping, "artist_id", "left")
    canonical = F.coalesce(F.col("_canonical"), F.col("artist_id")).alias("artist_id")
    return joined.select(*[canonical if c == "artist_id" else F.col(c) for c in plays.columns])


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Source ids pointed at two or more different targets, with the winner."""
    real = aliases.filter(F.col("bad_id") != F.col("good_id"))
    return (
        real.groupBy("bad_id")
        .agg(
            F.count_distinct("good_id").alias("n_targets"),
            F.count(F.lit(1)).alias("n_lines"),
            F.max_by("good_id", input_position()).alias("winner"),
        )
        .filter(F.col("n_targets") >= 2)
    )


def alias_cycles(aliases: DataFrame) -> DataFrame:
    """Kept sources whose one-hop resolution returns to themselves."""
    resolved = resolve_edges(kept_alias_edges(aliases))
    return resolved.filter(F.col("good_id") == F.col("bad_id")).select("bad_id", "next_id")


def unresolved_alias_chains(aliases: DataFrame) -> DataFrame:
    """Sources whose resolved target is still another kept source: chains of
    more than two hops, which the one-extra-hop rule leaves unfinished."""
    edges = kept_alias_edges(aliases)
    resolved = resolve_edges(edges).select("bad_id", "good_id")
    onward = edges.select(F.col("bad_id").alias("good_id"), F.col("good_id").alias("next_id"))
    return (
        resolved.filter(F.col("good_id") != F.col("bad_id"))
        .join(onward, "good_id", "inner")
        .select("bad_id", "good_id", "next_id")
    )


def alias_chain_lengths(aliases: DataFrame) -> DataFrame:
    """Walk kept alias edges to their end: ``(bad_id, final_id, hops)``, with
    NULLs for ids whose walk runs into a cycle.

    Pointer jumping: every round each unfinished id jumps to the endpoint of
    its current endpoint, doubling the distance covered, so a chain of length
    L needs about log2(L) rounds of one join each.  If a round finishes no id,
    every remaining walk is caught in a cycle (a finite chain would have an id
    at each distance below its length).  Each round's state is checkpointed to
    the shared checkpoint folder, which bounds lineage and survives lost
    executors."""
    edges = kept_alias_edges(aliases)
    sources = edges.select(F.col("bad_id").alias("jump"), F.lit(True).alias("_is_source"))
    state = (
        edges.select(F.col("bad_id").alias("node"), F.col("good_id").alias("jump"), F.lit(1).alias("hops"))
        .join(sources, "jump", "left")
        .select("node", "jump", "hops", F.col("_is_source").isNull().alias("done"))
        .checkpoint()
    )
    while True:
        active = state.filter(~F.col("done"))
        lookup = state.select(
            F.col("node").alias("jump"),
            F.col("jump").alias("_jump2"),
            F.col("hops").alias("_hops2"),
            F.col("done").alias("_done2"),
        )
        advanced = active.join(lookup, "jump", "inner").select(
            "node",
            F.col("_jump2").alias("jump"),
            (F.col("hops") + F.col("_hops2")).alias("hops"),
            F.col("_done2").alias("done"),
            F.col("_done2").alias("_new"),
        )
        finished = state.filter(F.col("done")).select("node", "jump", "hops", "done", F.lit(False).alias("_new"))
        state = finished.unionByName(advanced).checkpoint()
        progress = state.agg(
            F.count(F.when(~F.col("done"), 1)).alias("open"),
            F.count(F.when(F.col("_new"), 1)).alias("new"),
        ).first()
        state = state.drop("_new")
        if progress["open"] == 0 or progress["new"] == 0:
            break
    return state.select(
        F.col("node").alias("bad_id"),
        F.when(F.col("done"), F.col("jump")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def played_alias_sources(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Per mapped source id found in plays: its target, the play rows that
    canonicalization rewrites, and their distinct users."""
    joined = plays.join(alias_map, plays["artist_id"] == alias_map["bad_id"], "inner")
    return joined.groupBy("bad_id", "good_id").agg(
        F.count(F.lit(1)).alias("play_rows"), F.count_distinct("user_id").alias("users")
    )


def alias_target_names(alias_map: DataFrame, names: DataFrame) -> DataFrame:
    """The alias map with the current name of each source and target."""
    bad = names.select(F.col("artist_id").alias("bad_id"), F.col("name").alias("bad_name"))
    good = names.select(F.col("artist_id").alias("good_id"), F.col("name").alias("good_name"))
    return (
        alias_map.join(bad, "bad_id", "left")
        .join(good, "good_id", "left")
        .select("bad_id", "good_id", "bad_name", "good_name")
    )
