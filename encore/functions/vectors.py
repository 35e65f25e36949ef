"""Vector expressions over ARRAY<FLOAT|DOUBLE> factor columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Dot product of two equal-length arrays, accumulated in double.

    NULL when either side is NULL, so a missing factor vector can be mapped to
    NaN by the caller.  Runs as a JVM higher-order function, not a UDF."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
