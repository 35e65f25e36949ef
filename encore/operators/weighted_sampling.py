"""Negatives drawn as often as they are played.

All artists lie one after another on a line, each as long as its weight. For one user the
held-out artists are cut out of the line, and a draw is a whole number below the length that is left.
Two running totals turn it into an artist: the first adds the cut-out stretches before it, the second
counts the artists that begin at or before that place. No draw is rejected, so a user
whose held-out artists have nearly all plays costs no more than another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import uniform_index
from encore.operators.ordering import sum_strictly_before
from encore.operators.sampling import attempt_rows


def _at(place: Column, of_draw: bool, *ties: Column) -> Column:
    """A place on the line; whatever else lies there comes before a draw."""
    parts = [place, F.lit(int(of_draw)), *ties]
    return F.struct(*(part.cast("bigint").alias(f"p{n}") for n, part in enumerate(parts)))


def sample_popular_negatives(positives: DataFrame, weights: DataFrame, seed: int = 42) -> DataFrame:
    """Rows ``(user_id, artist_id)``: for each user of ``positives`` as many draws as the user has distinct artists there.

    ``weights`` has ``artist_id``, unique, and a whole ``weight`` above 0. Draws are independent and with
    replacement; an artist's chance is its weight's share among the artists that aren't the user's own in
    ``positives``. A user who has all artists gets no rows. The same seed and input give the same draws.

    Running totals are taken over pieces of the sorted rows, so neither a user with very many draws nor
    the line of all artists is one task's work."""
    line = sum_strictly_before(weights.select(F.lit(0).alias("line"), "artist_id", "weight"), "line", "artist_id", "weight", "first").checkpoint()
    total = line.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    own = positives.select("user_id", "artist_id").distinct().join(line.select("artist_id", "weight", "first"), "artist_id", "left")
    own = own.withColumns({"weight": F.coalesce("weight", F.lit(0)), "first": F.coalesce("first", F.lit(0))}).checkpoint()
    users = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("hi"), (F.lit(total) - F.sum("weight")).alias("free"))
    draws = attempt_rows(users.filter("free > 0").select("user_id", "free", F.lit(0).cast("bigint").alias("lo"), "hi"), keys=("user_id", "free"))
    drawn = draws.select("user_id", "j", uniform_index(seed, "popular", F.col("free"), F.col("user_id"), F.col("j")).alias("place"))

    cut = sum_strictly_before(own.filter("weight > 0").select("user_id", "first", "weight"), "user_id", "first", "weight", "before")
    none = F.lit(None).cast("bigint")
    cuts = cut.select("user_id", _at(F.col("first") - F.col("before"), False, F.col("first")).alias("at"), "weight", none.alias("j"), none.alias("place"))
    both = cuts.unionByName(drawn.select("user_id", _at(F.col("place"), True, F.col("j")).alias("at"), F.lit(0).alias("weight"), "j", "place"))
    moved = sum_strictly_before(both, "user_id", "at", "weight", "skipped").filter("j IS NOT NULL")
    moved = moved.select("user_id", "j", (F.col("place") + F.col("skipped")).alias("place"))

    begins = line.select(
        "line", _at(F.col("first"), False, F.col("artist_id"), F.lit(0)).alias("at"), F.lit(1).alias("begins"), none.cast("int").alias("user_id"), "artist_id"
    )
    ends = moved.select(
        F.lit(0).alias("line"), _at(F.col("place"), True, F.col("user_id"), F.col("j")).alias("at"), F.lit(0).alias("begins"), "user_id", none.cast("int").alias("artist_id")
    )
    counted = sum_strictly_before(begins.unionByName(ends), "line", "at", "begins", "n").checkpoint()
    artists = counted.filter("begins = 1").select((F.col("n") + 1).alias("n"), "artist_id")
    return counted.filter("begins = 0").select("n", "user_id").join(artists, "n").select("user_id", "artist_id")
