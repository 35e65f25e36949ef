"""Profile and report jobs over canonical plays, artists and aliases."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity, approx, lookup
from encore.operators import aliases as alias_ops
from encore.operators import misspelt
from encore.operators import names as name_ops
from encore.operators.split import split_plays as split
from encore.plans import inputs
from encore.plans.inputs import GUEST_USER
from encore.sources.store import read_latest, save_table, write_delta


def resolve_aliases(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Publish the resolved alias map ``(bad_id, good_id)``."""
    return save_table(inputs.alias_map(spark, data_dir), f"{inputs.output_root(spark, data_dir, tables)}/alias_map")


def canonicalize_plays(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Publish canonical plays ``(user_id, artist_id, play_count)``."""
    return save_table(
        inputs.canonical_plays(spark, data_dir), f"{inputs.output_root(spark, data_dir, tables)}/canonical_plays"
    )


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_conflicts(inputs.aliases(spark, data_dir))


def alias_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_cycles(inputs.aliases(spark, data_dir))


def unresolved_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.unresolved_alias_chains(inputs.aliases(spark, data_dir))


def alias_chain_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_chain_lengths(inputs.aliases(spark, data_dir))


def played_alias_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.played_alias_sources(inputs.plays(spark, data_dir), inputs.alias_map(spark, data_dir))


def alias_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_target_names(inputs.alias_map(spark, data_dir), inputs.artist_names(spark, data_dir))


def duplicate_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_ops.duplicate_artist_ids(inputs.artists(spark, data_dir))


def merge_artist_names(
    spark: SparkSession, data_dir: str, tables: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Upsert the loaded artist lines of ``data_dir`` into the keyed name
    table ``artist_names`` (latest line per id wins, in input order) and
    return the merged table.

    The batch is written as its own delta (default id: a checksum of the
    input location, so re-running the same input replaces its delta); the
    table resolves each id to its latest line across all deltas, so merging
    batches in order or all lines at once gives the same table."""
    path = f"{inputs.output_root(spark, data_dir, tables)}/artist_names"
    batch = name_ops.merge_artist_names(None, inputs.artists(spark, data_dir, keep_position=True))
    write_delta(batch, path, batch_id if batch_id is not None else zlib.crc32(data_dir.rstrip("/").encode("utf-8")))
    return read_latest(spark, path, ["artist_id"], ["file_name", "line_no"])


def artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.artist_catalog(inputs.canonical_plays(spark, data_dir))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.artist_popularity(inputs.plays(spark, data_dir), inputs.alias_map(spark, data_dir))


def artist_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.artist_listener_counts(inputs.canonical_plays(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_summary(inputs.canonical_plays(spark, data_dir))


def canonical_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.canonical_pair_totals(inputs.canonical_plays(spark, data_dir))


def top_artists_named(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return activity.top_artists_named(
        inputs.plays(spark, data_dir), inputs.artist_names(spark, data_dir), k, inputs.alias_map(spark, data_dir)
    )


def unnamed_played_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unnamed_played_artists(
        inputs.plays(spark, data_dir), inputs.artists(spark, data_dir), inputs.alias_map(spark, data_dir)
    )


def play_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.play_count_distribution(inputs.plays(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.heavy_users(inputs.plays(spark, data_dir))


def repeated_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeated_play_lines(inputs.plays(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dataset_summary(
        inputs.plays(spark, data_dir), inputs.alias_map(spark, data_dir), inputs.artists(spark, data_dir)
    )


def user_history(spark: SparkSession, data_dir: str, user_id: int = GUEST_USER) -> DataFrame:
    return lookup.user_history(inputs.canonical_plays(spark, data_dir), user_id)


def user_played_artist_names(spark: SparkSession, data_dir: str, user_id: int = GUEST_USER) -> DataFrame:
    return lookup.user_played_artist_names(
        inputs.canonical_plays(spark, data_dir), inputs.artists(spark, data_dir), user_id
    )


def user_top_artists(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's k most played canonical artists."""
    return activity.user_top_artists(inputs.canonical_plays(spark, data_dir), k)


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.positive_pairs(inputs.canonical_plays(spark, data_dir))


def split_plays(spark: SparkSession, data_dir: str, validation_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Canonical plays tagged ``'train'`` or ``'validation'``."""
    tagged = split(inputs.canonical_plays(spark, data_dir, keep_position=True), validation_fraction, seed)
    return tagged.select("user_id", "artist_id", "play_count", "side")


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_artist_listeners(inputs.canonical_plays(spark, data_dir))


def approx_user_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_user_play_quantiles(inputs.plays(spark, data_dir))


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_artists(inputs.canonical_plays(spark, data_dir))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_artists(inputs.plays(spark, data_dir), alias_map=inputs.alias_map(spark, data_dir))


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose names differ at most in case, white space or accent
    encoding, for review as new aliases."""
    return name_ops.suggest_aliases(
        inputs.artist_names(spark, data_dir), inputs.plays(spark, data_dir), inputs.alias_map(spark, data_dir)
    )


def suggest_misspelt_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose names are one typing error away from a more played
    artist's, for review as new aliases."""
    return misspelt.suggest_misspelt_artists(
        inputs.artist_names(spark, data_dir), inputs.plays(spark, data_dir), inputs.alias_map(spark, data_dir)
    )
