"""Artist alias lines: ``BAD<TAB>GOOD`` - artist BAD duplicates artist GOOD.

A line whose first field (the text before the first tab, or the whole line) is
empty carries no source id and is skipped.  Any other defect fails the job:
an alias that cannot be read would silently leave duplicate artists apart.
Self-aliases, repeats and conflicts are all loaded; alias resolution decides
what they mean, using the input position carried with each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.parsing import int32_or_null, strip_controls
from encore.sources.lines import describe_line, fail_unless


def _first_field():
    return F.substring_index(F.col("line"), "\t", 1)


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """``(bad_id, good_id, file_name, line_no)`` for every line with a source
    id; fails on a line with a source id that does not load."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    bad = int32_or_null(_first_field())
    good = int32_or_null(strip_controls(F.substr(line, tab + F.lit(1))))
    valid = (tab > 0) & bad.isNotNull() & good.isNotNull()
    with_source = lines.filter(_first_field() != "")
    checked = with_source.filter(
        fail_unless(
            F.coalesce(valid, F.lit(False)),
            F.concat(F.lit("malformed alias line "), describe_line()),
        )
    )
    return checked.select(
        bad.alias("bad_id"), good.alias("good_id"), F.col("file_name"), F.col("line_no")
    )


def load_aliases(lines: DataFrame) -> DataFrame:
    """Typed alias rows with their input position."""
    return parse_alias_lines(lines)


def rejected_alias_lines(lines: DataFrame) -> DataFrame:
    """Alias lines skipped because their first field is empty."""
    return lines.filter(_first_field() == "").select("file_name", "line_no", "line")
