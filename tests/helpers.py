"""Small line tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.lines import LINES_SCHEMA


def lines(spark: SparkSession, texts: list[str], file_name: str = "landing/f/0000.txt") -> DataFrame:
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def positioned(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
