"""Column expressions shared by the loaders and operators."""

from encore.functions.parsing import (
    CONTROL_AND_SPACE,
    INT_TEXT,
    int32_or_null,
    is_int32_text,
    strip_controls,
)
from encore.functions.vectors import dot

__all__ = [
    "CONTROL_AND_SPACE",
    "INT_TEXT",
    "int32_or_null",
    "is_int32_text",
    "strip_controls",
    "dot",
]
