"""Approximate statistics with stated error bounds, in one or two passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.activity import artist_totals

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_artist_listeners(plays: DataFrame, lg_entries: int = 13) -> DataFrame:
    """Estimated distinct listeners per artist, in one pass.

    Each artist gets a mergeable theta sketch (Apache DataSketches) of
    2**lg_entries hashed users.  Up to that many listeners the count is exact;
    beyond, the relative standard error is about 1 / sqrt(2**lg_entries), 1.1%
    at the default.  Sketches are combined map-side, so the shuffle carries
    sketches, never (artist, user) pairs."""
    listeners = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries))
    return plays.groupBy("artist_id").agg(listeners.cast("bigint").alias("listeners_est"))


def approx_user_play_quantiles(
    plays: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Quantiles of total plays per user from a mergeable quantile sketch;
    rank error at most 1/accuracy."""
    per_user = plays.groupBy("user_id").agg(F.sum(F.col("play_count").cast("bigint")).alias("total"))
    qs = [float(q) for q in quantiles]
    values = per_user.agg(F.percentile_approx("total", qs, accuracy).alias("_v"))
    zipped = values.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z"))
    return zipped.select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("bigint").alias("value"))


def approx_distinct_artists(plays: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct artists and users in one pass, from two
    HyperLogLog sketches (relative standard error about 0.4% at the
    default size)."""
    return plays.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", lg_config_k)).cast("bigint").alias("artists_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("users_est"),
    )


def approx_top_artists(plays: DataFrame, k: int = 20, alias_map: DataFrame | None = None) -> DataFrame:
    """Heavy hitters: the k artists on the most play rows.  Row counts per
    artist are combined map-side, so the shuffle carries one counter per
    artist and task; the counts are exact, well inside any sketch bound."""
    counts = artist_totals(plays, alias_map).select("artist_id", F.col("play_rows").alias("rows_est"))
    return counts.orderBy(F.desc("rows_est"), F.asc("artist_id")).limit(k)
