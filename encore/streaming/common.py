"""Stream sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.lines import LINES_SCHEMA
from encore.sources.store import latest_rows, never_written, tables_root, work_root, write_delta


def stream_lines(
    spark: SparkSession, source_dir: str, family: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of one family's landed line rows.  Its tables are all Parquet
    files and folders of part files whose names begin with ``family``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(line_tables(source_dir, family))


def line_tables(source_dir: str, family: str) -> str:
    return f"{source_dir.rstrip('/')}/{family}*.parquet"


# Version of the streaming state and sink layouts.  A checkpoint written by
# another layout is never resumed: the default folders include this number.
STATE_LAYOUT = 5


def stream_locations(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Default folders of one streaming job over one source: its progress
    below the session's checkpoint folder, its table below the tables root."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    place = f"encore-streams/v{STATE_LAYOUT}/{digest}/{name}"
    return f"{work_root(spark)}/{place}", f"{tables_root(spark)}/{place}"


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its
    failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_to_parquet(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def upsert_deltas(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write an update-mode aggregation as one delta per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch, table, batch_id)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The Parquet table at ``table``, or an empty one before any write."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if not never_written(error):
            raise
        return spark.createDataFrame([], schema)


def changes(checkpoint: str) -> str:
    """Where a stream's changes are kept, one delta per batch.  They lie beside its
    progress: a stream that starts anew also starts with no changes."""
    return f"{checkpoint.rstrip('/')}_changes"


def merged_changes(spark: SparkSession, checkpoint: str, keys: Sequence[str], order: Sequence[str], schema: str) -> DataFrame:
    """The latest row per key of a stream's changes, or an empty table before any.

    Each run merges the batches since the last merge into its result, so it reads
    no older ones, however long the stream has run.  A merge counts once it is
    noted as finished; one that broke off is done again."""
    merged, finished = f"{checkpoint.rstrip('/')}_merged", f"{checkpoint.rstrip('/')}_merges"
    before = read_table(spark, finished, "batch BIGINT").agg(F.max("batch")).first()[0]
    rows = read_table(spark, changes(checkpoint), f"{schema}, batch INT")
    if before is not None:
        earlier = spark.read.parquet(f"{merged}/{before}").withColumn("batch", F.lit(before))
        rows = rows.filter(F.col("batch") > before).unionByName(earlier)
    last = rows.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    if last != before:
        latest_rows(rows, keys, order).write.mode("overwrite").parquet(f"{merged}/{last}")
        spark.createDataFrame([(last,)], "batch BIGINT").write.mode("append").parquet(finished)
    return spark.read.parquet(f"{merged}/{last}")
