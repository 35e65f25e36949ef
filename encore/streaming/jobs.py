"""Streaming jobs over the landed line families.

Each job takes the landing folder ``data_dir`` and optional ``checkpoint`` and
``table`` locations (defaults: below ``spark.checkpoint.dir`` and the tables root),
runs its query until the available input is processed, and returns the
resulting table.  Run again after more files land, or after a failure, and it
continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.aliases import canonicalize_plays, resolve_aliases, resolve_edges
from encore.sources.aliases import parse_alias_lines
from encore.sources.artists import parse_artist_lines, rejected_artist_lines
from encore.sources.lines import ALIAS_LINES, ARTIST_LINES, LINES_SCHEMA, PLAY_LINES, input_position
from encore.sources.plays import parse_play_lines
from encore.sources.store import save_table, write_delta
from encore.streaming.common import (
    append_to_parquet,
    changes,
    finish,
    line_tables,
    merged_changes,
    read_table,
    stream_lines,
    stream_locations,
    upsert_deltas,
)


def _where(spark, data_dir, name, checkpoint, table):
    default_checkpoint, default_table = stream_locations(spark, data_dir, name)
    return checkpoint or default_checkpoint, table or default_table


def _source(spark: SparkSession, data_dir: str, family: str, max_files: int | None) -> DataFrame:
    return stream_lines(spark, data_dir, family, max_files)


def stream_load_plays(
    spark: SparkSession, data_dir: str, checkpoint: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parse play lines as they land and append typed rows to the plays
    table.  A malformed line fails its micro-batch, which is not committed,
    so nothing of it is appended; fixing the input and restarting resumes."""
    ck, out = _where(spark, data_dir, "plays", checkpoint, table)
    parsed = parse_play_lines(_source(spark, data_dir, PLAY_LINES, max_files))
    finish(append_to_parquet(parsed, out, ck))
    return read_table(spark, out, "user_id INT, artist_id INT, play_count INT")


def stream_rejected_artist_lines(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str | None = None,
    table: str | None = None,
    max_files: int | None = None,
    passed: str | None = None,
) -> DataFrame:
    """Route artist lines as they land: unloadable lines go to the
    quarantine table with their reason, loadable ones are passed on as typed
    artist rows (``passed``, default: next to the quarantine).  Each
    micro-batch writes both outputs as its own folder, so a replayed batch
    replaces what it wrote; a bad line never stops the stream.  Returns the
    quarantine table."""
    ck, out = _where(spark, data_dir, "artist_quarantine", checkpoint, table)
    loaded_out = passed or f"{out}_passed"

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_delta(rejected_artist_lines(batch), out, batch_id)
        write_delta(parse_artist_lines(batch, keep_position=True), loaded_out, batch_id)
        batch.unpersist()

    lines = _source(spark, data_dir, ARTIST_LINES, max_files)
    finish(lines.writeStream.option("checkpointLocation", ck).foreachBatch(route).trigger(availableNow=True).start())
    quarantine = read_table(spark, out, "file_name STRING, line_no BIGINT, line STRING, reason STRING, batch INT")
    return quarantine.select("file_name", "line_no", "line", "reason")


def _totals(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("play_rows"), F.sum(F.col("play_count").cast("bigint")).alias("total_plays")
    )


def stream_user_totals(
    spark: SparkSession, data_dir: str, checkpoint: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running play rows and total plays per user.  The running totals are
    streaming aggregation state (checkpointed); each batch's changed totals
    are written as a delta, and the latest are published."""
    ck, out = _where(spark, data_dir, "user_totals", checkpoint, table)
    parsed = parse_play_lines(_source(spark, data_dir, PLAY_LINES, max_files))
    finish(upsert_deltas(_totals(parsed, "user_id"), changes(ck), ck))
    schema = "user_id INT, play_rows BIGINT, total_plays BIGINT"
    return save_table(merged_changes(spark, ck, ["user_id"], ["batch"], schema), out)


def stream_artist_totals(
    spark: SparkSession, data_dir: str, checkpoint: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running play rows and total plays per canonical artist.  The state holds
    totals per artist id as played; the alias map of all alias lines landed so
    far is applied when the totals are published, so a later alias also moves
    plays that were counted before it."""
    ck, out = _where(spark, data_dir, "artist_totals", checkpoint, table)
    parsed = parse_play_lines(_source(spark, data_dir, PLAY_LINES, max_files))
    finish(upsert_deltas(_totals(parsed, "artist_id"), changes(ck), ck))
    schema = "artist_id INT, play_rows BIGINT, total_plays BIGINT"
    played = merged_changes(spark, ck, ["artist_id"], ["batch"], schema)
    landed = read_table(spark, line_tables(data_dir, ALIAS_LINES), LINES_SCHEMA)
    canonical = canonicalize_plays(played, resolve_aliases(parse_alias_lines(landed)))
    totals = canonical.groupBy("artist_id").agg(F.sum("play_rows").alias("play_rows"), F.sum("total_plays").alias("total_plays"))
    return save_table(totals, out)


def stream_artist_names(
    spark: SparkSession, data_dir: str, checkpoint: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Latest name per artist id as artist lines land; unloadable lines are
    skipped.  Rows carry their line position, and the later line wins
    whichever batch it arrives in.  The published table has one row per id."""
    ck, out = _where(spark, data_dir, "artist_names", checkpoint, table)
    loaded = parse_artist_lines(_source(spark, data_dir, ARTIST_LINES, max_files), keep_position=True)
    latest = loaded.groupBy("artist_id").agg(
        F.max_by(F.struct("name", "file_name", "line_no"), input_position()).alias("_latest")
    ).select("artist_id", "_latest.name", "_latest.file_name", "_latest.line_no")
    finish(upsert_deltas(latest, changes(ck), ck))
    schema = "artist_id INT, name STRING, file_name STRING, line_no BIGINT"
    return save_table(merged_changes(spark, ck, ["artist_id"], ["file_name", "line_no"], schema), out)


def stream_alias_resolution(
    spark: SparkSession, data_dir: str, checkpoint: str | None = None, table: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep the alias map current as alias lines land.

    The changes hold the kept edge per source id (latest non-self line wins, in
    input order), upserted per batch; the published map applies the
    one-extra-hop rule to them, so a new edge also re-resolves the sources
    pointing at it.  A malformed line with a source id fails the stream."""
    ck, out = _where(spark, data_dir, "alias_map", checkpoint, table)
    loaded = parse_alias_lines(_source(spark, data_dir, ALIAS_LINES, max_files))
    kept = (
        loaded.filter(F.col("bad_id") != F.col("good_id"))
        .groupBy("bad_id")
        .agg(F.max_by(F.struct("good_id", "file_name", "line_no"), input_position()).alias("_kept"))
        .select("bad_id", "_kept.good_id", "_kept.file_name", "_kept.line_no")
    )
    finish(upsert_deltas(kept, changes(ck), ck))
    schema = "bad_id INT, good_id INT, file_name STRING, line_no BIGINT"
    edges = merged_changes(spark, ck, ["bad_id"], ["file_name", "line_no"], schema)
    return save_table(resolve_edges(edges.select("bad_id", "good_id")).select("bad_id", "good_id"), out)
