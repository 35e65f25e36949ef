"""Negative sampling and grouped generation.

For each user with held-out plays, ``sample_negatives`` draws catalogue
artists uniformly with replacement, rejects the user's held-out artists, and
stops after n acceptances (n = the user's distinct held-out artists) or after
N draws (N = catalogue size), whichever comes first.

Draw j of user u is catalogue entry ``hash(seed, u, j) mod N``, so every draw
is reproducible and independent of partitioning.  Draws are generated in
chunks: a user's attempts are first expanded to chunk rows, spread over tasks
by a shuffle, and only then expanded to single attempts, so the guest account
with a huge quota is drawn by many tasks.  Attempts start at about twice the
expected need; users still short get more attempts in further rounds until
they reach n or N draws, so the result is exactly that of the sequential
rule, with no cap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import uniform_index
from encore.operators.ordering import chunked_position, dense_index

CHUNK = 4096


def attempt_rows(ranges: DataFrame, chunk: int = CHUNK, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Expand ``(*keys, lo, hi)`` to one row ``(*keys, j)`` per attempt
    ``lo <= j < hi``, chunk by chunk so no task expands a whole hot user."""
    c = F.lit(int(chunk)).cast("bigint")
    chunks = ranges.filter(F.col("hi") > F.col("lo")).select(
        *keys,
        "lo",
        "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / c), F.floor((F.col("hi") - 1) / c))).alias("_chunk"),
    )
    spread = chunks.repartition(*keys, "_chunk")
    start = F.greatest(F.col("lo"), F.col("_chunk") * c)
    stop = F.least(F.col("hi"), F.col("_chunk") * c + c) - 1
    return spread.select(*keys, F.explode(F.sequence(start, stop)).alias("j"))


def draw_from_catalog(
    attempts: DataFrame,
    indexed_catalog: DataFrame,
    pick: Callable[[Column, Column], Column],
    keys: tuple[str, ...] = ("user_id",),
) -> DataFrame:
    """Map each attempt to a catalogue artist: ``pick(user_id, j)`` gives a
    catalogue index, joined to ``indexed_catalog(artist_id, idx)``."""
    chosen = attempts.select(*keys, "j", pick(F.col("user_id"), F.col("j")).alias("idx"))
    return chosen.join(indexed_catalog, "idx", "inner").select(*keys, "j", "artist_id")


def keep_first_accepted(draws: DataFrame, rejects: DataFrame, quota: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Reject draws of a user's own artists and keep the first n accepted by
    attempt order.  ``quota`` is ``(user_id, n)``; the rank among accepted
    draws comes from per-chunk counts of the attempt index, never from a
    window over a whole user."""
    accepted = draws.join(rejects.select("user_id", "artist_id").distinct(), ["user_id", "artist_id"], "left_anti")
    return first_accepted(accepted, quota, chunk)


def first_accepted(
    accepted: DataFrame, quota: DataFrame, chunk: int = CHUNK, keys: tuple[str, ...] = ("user_id",)
) -> DataFrame:
    """The first n accepted draws ``(*keys, artist_id, j)`` per key."""
    ranked = chunked_position(accepted, list(keys), "j", "_position", chunk)
    return (
        ranked.join(quota, "user_id", "inner")
        .filter(F.col("_position") <= F.col("n"))
        .select(*keys, "artist_id", "j")
    )


def sample_negatives(
    positives: DataFrame,
    catalog: DataFrame,
    seed: int = 42,
    chunk: int = CHUNK,
    samples: int | None = None,
) -> DataFrame:
    """Sampled negatives ``(user_id, artist_id)`` for every user in
    ``positives`` (held-out ``(user_id, artist_id)`` rows, repeats allowed).

    Artists may repeat and a user's training artists may be drawn; only the
    user's own held-out artists are rejected.

    With ``samples=k`` the result is k independent samples in one job, as
    ``(sample, user_id, artist_id)``; sample s uses seed ``seed + s``, so
    sample 0 equals the single sample of the same seed.  Evaluations that
    each need fresh negatives share one distributed draw instead of k.

    Joins with the tables kept here are sort-merge joins: Spark takes such a table by its
    compressed size, would broadcast one of many million rows, and the driver would have to hold it.

    The indexed catalogue, the users' held-out sets and the accepted draws
    are persisted for the rounds (all deterministic, so lost blocks are
    recomputed identically); the draws are checkpointed whenever a top-up
    round extends them.  The result is checkpointed and the intermediates
    released before returning."""
    keep = StorageLevel.MEMORY_AND_DISK
    keys = ("sample", "user_id")
    indexed = dense_index(catalog, "artist_id").persist(keep)
    size = indexed.count()
    held_out = positives.select("user_id", "artist_id").distinct().persist(keep)
    quota = held_out.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).persist(keep)
    n_samples = 1 if samples is None else int(samples)
    if size == 0 or n_samples <= 0:
        empty = held_out.limit(0).select(F.lit(0).alias("sample"), "user_id", "artist_id").checkpoint()
        for frame in (indexed, held_out, quota):
            frame.unpersist()
        return empty if samples is not None else empty.drop("sample")
    big_n = F.lit(int(size)).cast("bigint")
    width = max(int(chunk), -(-int(size) // 16384))

    def pick(user: Column, j: Column) -> Column:
        return uniform_index(F.lit(int(seed)) + F.col("sample"), "negative", big_n, user, j)

    def accepted_draws(ranges: DataFrame) -> DataFrame:
        draws = draw_from_catalog(attempt_rows(ranges, width, keys), indexed.hint("merge"), pick, keys)
        return draws.join(held_out.hint("merge"), ["user_id", "artist_id"], "left_anti")

    first_budget = F.least(
        big_n,
        F.ceil(F.col("n") * 2 * big_n / F.greatest(big_n - F.col("n"), F.lit(1))).cast("bigint") + 16,
    )
    sample_ids = F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("sample")
    ranges = quota.select(sample_ids, "user_id", "n", F.lit(0).cast("bigint").alias("lo"), first_budget.alias("hi"))
    accepted = accepted_draws(ranges).persist(keep)
    persisted = [indexed, held_out, quota, accepted]
    while True:
        got = accepted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_got"))
        short = (
            ranges.join(got.hint("merge"), list(keys), "left")
            .filter((F.coalesce(F.col("_got"), F.lit(0)) < F.col("n")) & (F.col("hi") < big_n))
            .select(*keys, "n", F.col("hi").alias("lo"), F.least(big_n, F.col("hi") * 4).alias("hi"))
            .persist(keep)
        )
        persisted.append(short)
        if short.isEmpty():
            break
        accepted = accepted.unionByName(accepted_draws(short)).checkpoint()
        ranges = ranges.join(short.select(*keys, F.col("hi").alias("_hi")).hint("merge"), list(keys), "left").select(
            *keys, "n", "lo", F.coalesce(F.col("_hi"), F.col("hi")).alias("hi")
        ).checkpoint()
    result = first_accepted(accepted, quota.hint("merge"), width, keys).checkpoint()
    for frame in persisted:
        frame.unpersist()
    if samples is None:
        return result.select("user_id", "artist_id")
    return result.select("sample", "user_id", "artist_id")
