"""Profiles of the play data: catalogue, popularity, per-artist and per-user
activity, repeats, skew and a one-row summary.

All are built-in aggregations with partial (map-side) aggregation, so a hot
key - the shared guest account or a headline artist - is pre-aggregated in
every task before the shuffle and never lands in one task as raw rows.
Distinct counts are planned by Spark as a two-level aggregation keyed first
by (group, value), which spreads a hot group's distinct values as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.aliases import canonicalize_plays
from encore.operators.ordering import top_k_per_group


def _total_plays() -> Column:
    return F.sum(F.col("play_count").cast("bigint"))


def artist_catalog(plays: DataFrame) -> DataFrame:
    """Distinct artist ids over all plays, whatever the count."""
    return plays.select("artist_id").distinct()


def artist_popularity(plays: DataFrame, alias_map: DataFrame | None = None) -> DataFrame:
    """Exact 64-bit sum of play counts per artist, as a double."""
    return artist_totals(plays, alias_map).select("artist_id", F.col("total_plays").cast("double").alias("popularity"))


def artist_listener_counts(plays: DataFrame) -> DataFrame:
    """Per artist: distinct listeners, play rows and total plays."""
    return plays.groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("play_rows"),
        _total_plays().alias("total_plays"),
    )


def artist_totals(plays: DataFrame, alias_map: DataFrame | None = None) -> DataFrame:
    """Per artist: play rows and total plays.

    Given an alias map, plays are summed per artist id as played, and only these
    few sums are mapped to canonical artists and summed again; no play
    is joined."""
    totals = plays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("play_rows"), _total_plays().alias("total_plays")
    )
    if alias_map is None:
        return totals
    return canonicalize_plays(totals, alias_map).groupBy("artist_id").agg(
        F.sum("play_rows").alias("play_rows"), F.sum("total_plays").alias("total_plays")
    )


def user_activity_summary(plays: DataFrame) -> DataFrame:
    """Per user: play rows, distinct artists and total plays."""
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        _total_plays().alias("total_plays"),
    )


def user_totals(plays: DataFrame) -> DataFrame:
    """Per user: play rows and total plays."""
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("play_rows"), _total_plays().alias("total_plays")
    )


def canonical_pair_totals(plays: DataFrame) -> DataFrame:
    """Repeated (user, artist) rows merged into one, with summed plays."""
    return plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("rows"), _total_plays().alias("total_plays")
    )


def top_artists_named(plays: DataFrame, names: DataFrame, k: int = 20, alias_map: DataFrame | None = None) -> DataFrame:
    """The k artists with the most total plays, best first, with their
    current name (NULL when unnamed).  Planned as a per-task top-k merge, so
    only k rows per task reach the final ordering."""
    totals = artist_totals(plays, alias_map).select("artist_id", "total_plays")
    top = totals.orderBy(F.desc("total_plays"), F.asc("artist_id")).limit(k)
    ranked = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.desc("total_plays"), F.asc("artist_id"))).cast("int"),
    )
    return ranked.join(names.select("artist_id", "name"), "artist_id", "left").select(
        "position", "artist_id", "total_plays", "name"
    )


def unnamed_played_artists(plays: DataFrame, artists: DataFrame, alias_map: DataFrame | None = None) -> DataFrame:
    """Played artists with no loaded name line, with their activity.  Plays
    are aggregated per artist before the anti-join, so only one row per
    artist meets the name table."""
    named = artists.select("artist_id")
    return artist_totals(plays, alias_map).join(named, "artist_id", "left_anti")


def power_of_two_floor(value: Column) -> Column:
    """Largest power of two not above a positive integer, computed from
    log2 and corrected by one step either way against rounding."""
    v = value.cast("bigint")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(v))).cast("bigint")
    return F.when(guess > v, guess / 2).when(guess * 2 <= v, guess * 2).otherwise(guess).cast("bigint")


def play_count_distribution(plays: DataFrame) -> DataFrame:
    """Histogram of play counts in power-of-two buckets; 0 holds counts of
    zero or below."""
    bucket = F.when(F.col("play_count") <= 0, F.lit(0).cast("bigint")).otherwise(
        power_of_two_floor(F.col("play_count"))
    )
    return plays.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("rows"), _total_plays().alias("total_plays")
    )


def heavy_users(plays: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users owning at least ``min_share`` of all play rows.  The total row
    count is a scalar subquery, evaluated once and used as a constant."""
    total = plays.select(F.count(F.lit(1))).scalar()
    per_user = user_totals(plays)
    heavy = F.col("play_rows") * F.lit(1.0 / min_share) >= total if min_share else F.lit(True)
    return per_user.filter(heavy).select(
        "user_id",
        "play_rows",
        (F.col("play_rows") / total).cast("double").alias("share"),
        "total_plays",
    )


def repeated_play_lines(plays: DataFrame) -> DataFrame:
    """Play rows delivered on two or more lines with identical values."""
    return (
        plays.groupBy("user_id", "artist_id", "play_count")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def dataset_summary(raw_plays: DataFrame, alias_map: DataFrame, artists: DataFrame) -> DataFrame:
    """One-row profile.  Raw plays are canonicalized once; the play-side
    figures come from a single aggregation over that join, the alias and
    artist figures from their own tables, combined as scalar subqueries."""
    mapping = alias_map.select(F.col("bad_id").alias("artist_id"), F.col("good_id").alias("_canonical"))
    joined = raw_plays.join(mapping, "artist_id", "left")
    play_side = joined.agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("artist_id").alias("raw_artists"),
        F.count_distinct(F.coalesce("_canonical", "artist_id")).alias("canonical_artists"),
        F.coalesce(_total_plays(), F.lit(0).cast("bigint")).alias("total_plays"),
    )
    alias_entries = alias_map.select(F.count(F.lit(1))).scalar()
    artist_rows = artists.select(F.count(F.lit(1))).scalar()
    named = artists.select(F.count_distinct("artist_id")).scalar()
    return play_side.select(
        "play_rows",
        "users",
        "raw_artists",
        "canonical_artists",
        "total_plays",
        alias_entries.alias("alias_entries"),
        artist_rows.alias("artist_rows"),
        named.alias("named_artists"),
    )


def user_top_artists(plays: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k most played artists by total plays (ties by artist id):
    ``(user_id, position, artist_id, total_plays)``.  Plays are merged per
    (user, artist) first, then ranked with a two-stage top-k, so the guest
    account's artists are ranked by many tasks."""
    totals = plays.groupBy("user_id", "artist_id").agg(_total_plays().alias("total_plays"))
    top = top_k_per_group(totals, "user_id", "total_plays", "artist_id", k)
    return top.select("user_id", "position", "artist_id", "total_plays")
