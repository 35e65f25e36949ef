"""Artist name lines: ``ID<TAB>NAME``.

The line is cut at its first tab.  Lines without a tab or with an id that is
not a plain signed 32-bit integer are dropped (quarantined with a reason by
``rejected_artist_lines``); nothing fails the job.  Names lose every leading
and trailing character at or below U+0020 and keep everything else: inner
tabs, case, and all other Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.parsing import int32_or_null, strip_controls

NO_TAB = "no_tab"
BAD_ID = "bad_id"


def _fields(line: Column) -> tuple[Column, Column, Column]:
    tab = F.instr(line, "\t")
    artist_id = int32_or_null(F.substring_index(line, "\t", 1))
    name = strip_controls(F.substr(line, tab + F.lit(1)))
    reason = F.when(tab == 0, F.lit(NO_TAB)).when(artist_id.isNull(), F.lit(BAD_ID))
    return artist_id, name, reason


def artist_reject_reason(line: Column) -> Column:
    """``'no_tab'``, ``'bad_id'`` or NULL when the line loads."""
    return _fields(line)[2]


def parse_artist_lines(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Loadable artist lines as ``(artist_id, name)``; repeats are kept."""
    artist_id, name, reason = _fields(F.col("line"))
    cols = [artist_id.alias("artist_id"), name.alias("name")]
    if keep_position:
        cols += [F.col("file_name"), F.col("line_no")]
    return lines.filter(reason.isNull()).select(*cols)


def load_artists(lines: DataFrame) -> DataFrame:
    """Typed artist rows ``(artist_id, name)``."""
    return parse_artist_lines(lines)


def rejected_artist_lines(lines: DataFrame) -> DataFrame:
    """Dropped artist lines with the reason: together with ``load_artists``
    every line is accounted for exactly once."""
    reason = artist_reject_reason(F.col("line"))
    return lines.select("file_name", "line_no", "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
