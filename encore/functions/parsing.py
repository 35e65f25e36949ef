"""Text-to-value expressions used by the line loaders.

All parsing stays inside Catalyst expressions (regex match, split, cast), so
the loaders run in whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only, and nothing else.
# ``\z`` anchors at the true end of input (``$`` would also accept a trailing
# line terminator such as ``\r``).
INT_TEXT = r"^[+-]?[0-9]+\z"

# Characters removed from both ends of names and alias targets: every code
# point from U+0000 up to and including U+0020 (space, tab, CR, LF, VT, FF and
# the other C0 controls).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))


def int32_or_null(text: Column) -> Column:
    """The integer written in ``text``, or NULL unless it is a signed ASCII
    integer inside the 32-bit range.  Leading ``+`` and zeros are accepted."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def is_int32_text(text: Column) -> Column:
    """True when ``text`` is a signed ASCII integer that fits in 32 bits."""
    return F.coalesce(int32_or_null(text).isNotNull(), F.lit(False))


def strip_controls(text: Column) -> Column:
    """Remove every leading and trailing character at or below U+0020."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))
