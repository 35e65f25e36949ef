"""Typed inputs shared by the jobs, derived from the landed line tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from encore.operators.aliases import canonicalize_plays, resolve_aliases
from encore.operators.names import latest_artist_names
from encore.sources.aliases import parse_alias_lines
from encore.sources.artists import parse_artist_lines
from encore.sources.lines import ALIAS_LINES, ARTIST_LINES, PLAY_LINES, read_lines
from encore.sources.plays import parse_play_lines
from encore.sources.store import tables_root

# The shared guest account present in every listening profile; the default
# user of the per-user reports.
GUEST_USER = 9000017


def output_root(spark: SparkSession, data_dir: str, tables: str | None = None) -> str:
    """Where a job publishes tables for one input directory."""
    if tables:
        return tables.rstrip("/")
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{tables_root(spark)}/encore-{digest}"


def play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, PLAY_LINES)


def artist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, ARTIST_LINES)


def alias_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, ALIAS_LINES)


def plays(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """Strictly loaded plays (raw artist ids)."""
    return parse_play_lines(play_lines(spark, data_dir), keep_position=keep_position)


def artists(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """Loaded artist rows (names trimmed, repeats kept)."""
    return parse_artist_lines(artist_lines(spark, data_dir), keep_position=keep_position)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded alias rows with input position."""
    return parse_alias_lines(alias_lines(spark, data_dir))


def alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved alias map ``(bad_id, good_id)``."""
    return resolve_aliases(aliases(spark, data_dir))


def canonical_plays(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """Plays with artist ids mapped through the alias map, every row kept."""
    return canonicalize_plays(plays(spark, data_dir, keep_position), alias_map(spark, data_dir))


def artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded name per artist id."""
    return latest_artist_names(artists(spark, data_dir, keep_position=True))
