"""Versioned tables: each publication is a complete new version that readers switch to at once.

A version's tables are written to a new folder first. Then its rows are appended to the list of
published versions as a single file, which appears whole or not at all. A run that stops before
that leaves readers on the version they had, and older versions stay readable. One
publisher writes to a root at a time.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.store import table_exists

PUBLISHED = "version INT, table STRING, folder STRING, rows BIGINT, added BIGINT, removed BIGINT"


def published(spark: SparkSession, root: str) -> DataFrame:
    """One row per published version and table, with its folder and how it differs from the version before."""
    path = f"{root}/published"
    return spark.read.schema(PUBLISHED).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], PUBLISHED)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The number of the latest complete version."""
    return published(spark, root).agg(F.max("version")).first()[0]


def read_snapshot(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """A table of one version, by default of the latest one.

    Readers of several tables pass one ``version`` to all, so that these belong together."""
    version = version or current_version(spark, root)
    found = published(spark, root).filter((F.col("version") == version) & (F.col("table") == table)).first() if version else None
    if found is None:
        raise LookupError(f"no table {table} in version {version} below {root}")
    return spark.read.parquet(f"{root}/{found['folder']}/{table}")


def row_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row ``(rows, added, removed)``: how two states of a table differ, each repetition counted.

    Equal rows combine before the shuffle, so a row repeated very often is no task's burden."""
    both = after.withColumn("_new", F.lit(1)).withColumn("_old", F.lit(0))
    if before is not None:
        both = both.unionByName(before.withColumn("_new", F.lit(0)).withColumn("_old", F.lit(1)))
    counted = both.groupBy(*after.columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    surplus = lambda more, less: F.coalesce(F.sum(F.greatest(F.col(more) - F.col(less), F.lit(0))), F.lit(0))
    return counted.agg(F.coalesce(F.sum("_new"), F.lit(0)).alias("rows"), surplus("_new", "_old").alias("added"), surplus("_old", "_new").alias("removed"))


def publish_snapshot(tables: dict[str, DataFrame], root: str) -> int:
    """Write all tables as the next version, make it the current one, and return its number.

    If any table can't be computed, nothing is published."""
    spark = next(iter(tables.values())).sparkSession
    before = current_version(spark, root)
    version = (before or 0) + 1
    folder = f"versions/{version}-{uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{folder}/{name}")
    earlier = {row["table"] for row in published(spark, root).filter(F.col("version") == before).collect()} if before else set()
    entries = []
    for name in tables:
        old = read_snapshot(spark, root, name, before) if name in earlier else None
        entries.append((version, name, folder, *row_changes(old, spark.read.parquet(f"{root}/{folder}/{name}")).first()))
    spark.createDataFrame(entries, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return version


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """``(version, table, rows, added, removed, current)`` of all published versions."""
    rows = published(spark, root)
    latest = rows.select(F.max("version")).scalar()
    return rows.select("version", "table", "rows", "added", "removed", (F.col("version") == latest).alias("current"))
