"""Play-count lines: ``USER ARTIST COUNT``, three integers and single spaces.

The loader is strict: one malformed line fails the whole job, because a
silently dropped play would bias every count, popularity and model built on
top.  ``invalid_play_lines`` reports offending lines before a load is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.lines import describe_line, fail_unless

# Three integer fields separated by single spaces, then optional trailing
# spaces.
PLAY_LINE = r"^[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *\z"

PLAY_COLUMNS = ("user_id", "artist_id", "play_count")


def _values(line: Column) -> Column:
    """The three fields as a struct of INTs (NULL where out of range)."""
    parts = F.split(F.rtrim(line), " ")
    return F.struct(*[F.get(parts, i).try_cast("int").alias(name) for i, name in enumerate(PLAY_COLUMNS)])


def _in_range(values: Column) -> Column:
    return values["user_id"].isNotNull() & values["artist_id"].isNotNull() & values["play_count"].isNotNull()


def play_line_is_valid(line: Column) -> Column:
    """True when the line loads as a play row."""
    return F.coalesce(line.rlike(PLAY_LINE) & _in_range(_values(line)), F.lit(False))


def _complaint() -> Column:
    return F.concat(F.lit("malformed play line "), describe_line())


def parse_play_lines(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Strictly parse play lines into ``(user_id, artist_id, play_count)``.

    Repeated lines give repeated rows; nothing is merged, and zero or negative
    counts are kept.  With ``keep_position`` the ``file_name`` and ``line_no``
    of each row's line are carried along (used for reproducible splits).

    The shape check is a filter, so it holds even when no column is read;
    the 32-bit range check sits in the one projected struct the output
    columns come from, so each line is split and cast once."""
    message = _complaint()
    shaped = lines.filter(fail_unless(F.col("line").rlike(PLAY_LINE), message))
    values = _values(F.col("line"))
    typed = F.when(_in_range(values), values).otherwise(F.raise_error(message))
    position = ["file_name", "line_no"] if keep_position else []
    out = shaped.select(typed.alias("_play"), *position)
    return out.select(*[F.col(f"_play.{name}").alias(name) for name in PLAY_COLUMNS], *position)


def load_plays(lines: DataFrame) -> DataFrame:
    """Typed play rows; fails on the first malformed line."""
    return parse_play_lines(lines)


def invalid_play_lines(lines: DataFrame) -> DataFrame:
    """Every line the strict loader would reject, with its text unchanged."""
    return lines.filter(~play_line_is_valid(F.col("line"))).select("file_name", "line_no", "line")
