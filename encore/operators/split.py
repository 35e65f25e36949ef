"""Reproducible random train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import uniform01

TRAIN = "train"
VALIDATION = "validation"


def split_plays(plays: DataFrame, validation_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Tag each play row ``'train'`` or ``'validation'``.

    Each row goes to validation independently with the given probability,
    decided by a seeded hash of its line identity (``file_name``, ``line_no``)
    rather than ``rand()``: the split does not depend on partitioning, a
    retried task draws the same way, and a seed reproduces it exactly."""
    draw = uniform01(seed, "split", F.col("file_name"), F.col("line_no"))
    side = F.when(draw < F.lit(float(validation_fraction)), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    return plays.withColumn("side", side)


def stored_split(split: DataFrame) -> DataFrame:
    """Checkpoint the columns of a split that training and evaluation use.

    Plays are sorted within their partitions, as they take a quarter less disk then."""
    columns = split.select("user_id", "artist_id", "play_count", "side")
    return columns.sortWithinPartitions("side", "user_id", "artist_id").checkpoint()


def side(split: DataFrame, name: str) -> DataFrame:
    """Rows of one side of a split, without the side column."""
    return split.filter(F.col("side") == name).drop("side")
