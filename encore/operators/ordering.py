"""Order-dependent primitives that never put a whole group in one task.

A window partitioned by user would put every row of the shared guest account
(a tenth of all plays, or more) into a single task.  These helpers get the
same answers while every window stays bounded:

* ``sum_strictly_before`` - per group, the running total of a value over
  rows ordered strictly before each row; rows are range-partitioned into
  pieces with a small per-piece offset table;
* ``chunked_position`` - per group, the position of a row by an integer
  order, from per-chunk counts;
* ``dense_index`` - number distinct integer ids 0..N-1 in ascending order
  without a global single-partition window;
* ``top_k_per_group`` - per group, the k best rows, in two salted stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffle_parts(df: DataFrame, parts: int | None = None) -> int:
    """``parts``, or else the session's number of shuffle partitions."""
    if parts:
        return int(parts)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sum_strictly_before(df: DataFrame, group: str, order: str, value: str, out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``group`` whose
    ``order`` is strictly lower.  Rows must be unique in (group, order) and
    ``order`` non-null; NaN sorts above every number.

    Rows are range-partitioned on (group, order) into ``parts`` pieces, so a
    hot group is cut over several tasks.  Each task takes running totals
    within its piece, and a table with one row per (group, piece) supplies the
    totals of the earlier pieces.  That table grows with the groups, so it is
    merged where it lies and never sent through the driver."""
    # The piece id comes from sampled range bounds; it is materialized once
    # so both uses below see the same assignment, including after retries.
    ranged = (
        df.repartitionByRange(shuffle_parts(df, parts), F.col(group), F.col(order))
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_piece", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    piece_sums = ranged.groupBy(group, "_piece").agg(F.sum(value).alias("_piece_sum"))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = piece_sums.select(
        group, "_piece", F.coalesce(F.sum("_piece_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets.hint("merge"), [group, "_piece"], "inner")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_piece", "_local", "_offset")
    )


def chunked_position(df: DataFrame, group: str | list[str], order: str, out: str, chunk: int) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group (one
    or more key columns) by an integer ``order`` that is unique per group.

    Rows are cut into chunks of ``chunk`` consecutive order values: a row's
    position is its row number inside its chunk (a window over at most
    ``chunk`` rows) plus the row count of the group's earlier chunks (a
    window over one row per chunk).  Both are partitioned alike for their
    windows, so they are merged in place, however small the counts look."""
    keys = [group] if isinstance(group, str) else list(group)
    width = F.lit(int(chunk)).cast("bigint")
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / width))
    counts = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = chunked.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order)))
    return (
        numbered.join(offsets.hint("merge"), [*keys, "_chunk"], "inner")
        .withColumn(out, F.col("_offset") + F.col("_r"))
        .drop("_chunk", "_r", "_offset")
    )


def dense_index(ids: DataFrame, column: str, out: str = "idx", bucket_bits: int = 16) -> DataFrame:
    """Number the distinct values of an integer column 0..N-1 in ascending
    order.

    Values are cut into buckets of 2**bucket_bits consecutive integers.  A
    bucket holds at most that many distinct values, and 32-bit ids give at
    most 2**(32 - bucket_bits) buckets, so both the per-bucket numbering and
    the bucket offset table are bounded whatever the data size.  The offsets are
    what is broadcast: Spark might choose the numbered values, which the driver
    would have to hold."""
    width = float(1 << bucket_bits)
    distinct = ids.select(column).distinct()
    bucketed = distinct.withColumn("_bucket", F.floor(F.col(column) / F.lit(width)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = bucketed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1)
    return ranked.join(F.broadcast(offsets), "_bucket", "inner").select(
        column, (F.col("_offset") + F.col("_rank")).cast("bigint").alias(out)
    )


def top_k_per_group(
    df: DataFrame, group: str, score: str, tiebreak: str, k: int, buckets: int = 64
) -> DataFrame:
    """Add ``position`` and keep each group's k rows with the highest
    ``score`` (ties by ascending ``tiebreak``).

    Two stages, so a hot group never sits in one window: rows are first
    ranked within (group, hash bucket of the tiebreak) and cut to k there;
    the survivors, at most k per bucket, are ranked within the group."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(int(buckets))))
    order = [F.desc(score), F.asc(tiebreak)]
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    survivors = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") <= k)
