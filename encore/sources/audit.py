"""Per-file load accounting across the three line families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.artists import artist_reject_reason
from encore.sources.plays import play_line_is_valid


def load_audit_by_file(play_lines: DataFrame, artist_lines: DataFrame, alias_lines: DataFrame) -> DataFrame:
    """One row per (family, file): lines read, loaded and dropped.

    Invalid play lines are counted as dropped instead of failing, so the audit
    can run before a strict load.  Each family is one narrow scan plus a
    partial aggregation on file name; only per-file counters are shuffled."""
    line = F.col("line")
    flagged = (
        play_lines.select(F.lit("plays").alias("family"), "file_name", play_line_is_valid(line).alias("ok"))
        .unionByName(
            artist_lines.select(
                F.lit("artists").alias("family"), "file_name", artist_reject_reason(line).isNull().alias("ok")
            )
        )
        .unionByName(
            alias_lines.select(
                F.lit("aliases").alias("family"),
                "file_name",
                (F.substring_index(line, "\t", 1) != "").alias("ok"),
            )
        )
    )
    counts = flagged.groupBy("family", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("loaded"),
    )
    return counts.select(
        "family", "file_name", "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("dropped")
    )
