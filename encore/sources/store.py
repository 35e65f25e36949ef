"""Writing result tables.

Jobs publish their results as Parquet tables under a tables root.  The root is
an argument of every writing function; ``tables_root(spark)`` gives the
session's default: the ``spark.encore.tables.dir`` setting if present, else Spark's
warehouse directory.  On a cluster both name shared storage.

Two layouts are used:

* plain tables, overwritten as a whole (re-running a job replaces, never
  appends);
* keyed upsert tables, written as one delta directory per batch
  (``batch=<id>``).  A replayed batch overwrites its own delta, so a retried
  micro-batch is idempotent, and a reader resolves each key to its latest row.
  This gives MERGE-like semantics on plain Parquet without rewriting the whole
  table for every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tables_root(spark: SparkSession) -> str:
    """Default root for result tables in this session."""
    root = spark.conf.get("spark.encore.tables.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts: the session's
    ``spark.checkpoint.dir``.  Fails when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def save_tables(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Overwrite the Parquet table at each path and read them back.

    All rows are computed and checkpointed before any table is touched, so a
    job that fails on bad input leaves every earlier table as it was."""
    ready = {path: df.checkpoint() for path, df in tables.items()}
    for path, df in ready.items():
        df.write.mode("overwrite").parquet(path)
    return [df.sparkSession.read.parquet(path) for path, df in ready.items()]


def save_table(df: DataFrame, path: str) -> DataFrame:
    """``save_tables`` for one table."""
    return save_tables({path: df})[0]


def never_written(error: AnalysisException) -> bool:
    """Whether reading failed because nothing is stored at the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at a path."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if not never_written(error):
            raise
        return False
    return True


def write_delta(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of keyed rows as the delta ``batch=<batch_id>``;
    writing the same batch again replaces it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={int(batch_id)}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Resolve a keyed upsert table: per key, the row greatest in ``order``.

    ``order`` may name ``batch`` (the delta's batch id) or any value column.
    The resolution is one aggregation with map-side combine on the keys."""
    return latest_rows(spark.read.parquet(path), keys, order)


def latest_rows(deltas: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest in ``order``, without its ``batch``."""
    values = [c for c in deltas.columns if c not in keys and c != "batch"]
    latest = deltas.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(*keys, "_row.*")
