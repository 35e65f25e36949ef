"""Exact top-k recommendations for all users over factor tables, without scoring most artists.

A score is at most the product of both vectors' lengths. Artists are therefore sorted by length and cut
into blocks. Every user is scored against the first block, whose k-th best score is the least that
any other artist has to reach, and then only against the blocks whose longest vector could reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.vectors import dot

#: Neighbouring artist blocks that one task takes together.
BLOCKS_AT_ONCE = 64
USERS_AT_ONCE = 1024
USERS_PER_TASK = 1 << 16
#: Scores are sums of rounded products; the bound allows for that.
ROUNDING = 1 + 1e-9


def artist_blocks(item_factors: DataFrame, block_size: int) -> DataFrame:
    """``(block, length, ids, vectors)``: artists from the longest vector to the shortest, by id within a block."""
    blocks = max(1, math.ceil(item_factors.count() / block_size))
    artists = item_factors.select("id", "features", F.sqrt(dot(F.col("features"), F.col("features"))).alias("length"))
    ranged = artists.repartitionByRange(blocks, F.desc("length"), F.asc("id")).withColumn("block", F.spark_partition_id())
    rows = F.sort_array(F.collect_list(F.struct("id", "features")))
    return ranged.groupBy("block").agg(F.max("length").alias("length"), rows.alias("rows")).select("block", "length", F.col("rows.id").alias("ids"), F.col("rows.features").alias("vectors")).checkpoint()


def best_of_block(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each user's k best artists of a block, best first; of equal scores the one that comes first in ``ids``.

    ``scores`` has a row per user and -inf where an artist is left out; it is used up."""
    every, found = np.arange(len(scores)), []
    for _ in range(min(k, len(ids))):
        best = scores.argmax(axis=1)
        found.append((ids[best], scores[every, best]))
        scores[every, best] = -np.inf
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def best_of_both(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each user's k best artists of two lists ``(ids, scores)``, so that a task keeps k of them, however many blocks it sees."""
    ids, scores = (np.concatenate(both, axis=1) for both in zip(one, other))
    order = np.lexsort((ids, -scores, ~np.isnan(scores)), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _scores(vectors: np.ndarray, played: list, ids: np.ndarray, artists: np.ndarray) -> np.ndarray:
    scores = vectors @ artists.T
    for row, own in enumerate(played):
        if own is not None and len(own):
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            scores[row, at[ids[at] == own]] = -np.inf
    return scores


def _played_by_blocks(played: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(id, chunk, played)``: the artists that each user has played, by chunk of blocks."""
    chunk_of = blocks.select(F.floor(F.col("block") / BLOCKS_AT_ONCE).alias("chunk"), F.explode("ids").alias("artist_id"))
    pairs = played.select(F.col("user_id").alias("id"), "artist_id").distinct().join(chunk_of, "artist_id")
    return pairs.groupBy("id", "chunk").agg(F.sort_array(F.collect_list("artist_id")).alias("played")).checkpoint()


def _with_played(users: DataFrame, played: DataFrame | None) -> DataFrame:
    if played is None:
        return users.withColumn("played", F.lit(None).cast("array<int>"))
    return users.join(played, ["id", "chunk"], "left")


def _first_block(user_factors: DataFrame, blocks: DataFrame, k: int, played: DataFrame | None) -> DataFrame:
    """``(id, features, last, least, artist_ids, scores)``: users with their best artists of the first block.

    ``last`` is the last block that could hold a better one, and ``least`` the score it has to reach."""
    order = blocks.select("block", "length").orderBy("block").collect()  # one number per block of artists
    numbers, lengths = np.array([r["block"] for r in order]), np.array([r["length"] for r in order])
    first = blocks.filter(F.col("block") == int(numbers[0])).first()
    ids, artists = np.array(first["ids"], np.int32), np.array(first["vectors"], np.float64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                part = batch.iloc[start : start + USERS_AT_ONCE]
                vectors = np.stack(part["features"]).astype(np.float64)
                best, scores = best_of_block(ids, _scores(vectors, part["played"].tolist(), ids, artists), k)
                least = scores[:, -1] if scores.shape[1] == k else np.full(len(part), -np.inf)
                reach = np.linalg.norm(vectors, axis=1)[:, None] * lengths * ROUNDING
                needed = ~(reach < least[:, None])
                last = numbers[len(numbers) - 1 - needed[:, ::-1].argmax(axis=1)]
                yield pd.DataFrame(
                    {"id": part["id"], "features": part["features"], "last": np.where(needed.any(axis=1), last, numbers[0]), "least": least, "artist_ids": list(best), "scores": list(scores)}
                )

    users = _with_played(user_factors.select("id", "features").withColumn("chunk", F.floor(F.lit(int(numbers[0])) / BLOCKS_AT_ONCE)), played)
    schema = "id INT, features ARRAY<DOUBLE>, last INT, least DOUBLE, artist_ids ARRAY<INT>, scores ARRAY<DOUBLE>"
    return users.select("id", F.col("features").cast("array<double>").alias("features"), "played").mapInPandas(score, schema).checkpoint()


def _other_blocks(users: DataFrame, blocks: DataFrame, k: int, played: DataFrame | None) -> DataFrame:
    """``(user_id, artist_id, score)``: candidates of all blocks after the first one."""
    first = blocks.agg(F.min("block")).first()[0]
    chunk = lambda block: F.floor(block / BLOCKS_AT_ONCE)
    wanted = users.filter(F.col("last") > first).select(
        "id", "features", "least", F.explode(F.sequence(chunk(F.lit(first + 1)), chunk(F.col("last")))).alias("chunk")
    )
    # far chunks have few users left, so each chunk has its own number of user groups
    groups = F.broadcast(wanted.groupBy("chunk").agg(F.ceil(F.count("*") / USERS_PER_TASK).alias("groups")).checkpoint())
    wanted = _with_played(wanted, played).join(groups, "chunk").withColumn("part", F.pmod(F.xxhash64("id"), F.col("groups")))
    sent = blocks.filter(F.col("block") > first).withColumn("chunk", chunk(F.col("block"))).join(groups, "chunk")
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))

    def score(people: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        stacked = [(b.length, np.asarray(b.ids, np.int32), np.stack(b.vectors).astype(np.float64)) for b in offered.sort_values("block").itertuples()]
        for start in range(0, len(people), USERS_AT_ONCE):
            part = people.iloc[start : start + USERS_AT_ONCE]
            vectors, own = np.stack(part["features"]), part["played"].tolist()
            least, lengths = part["least"].to_numpy().copy(), np.linalg.norm(vectors, axis=1) * ROUNDING
            top_ids, top = np.zeros((len(part), k), np.int32), np.full((len(part), k), -np.inf)
            for length, ids, artists in stacked:
                open_ = np.flatnonzero(~(lengths * length < least))
                if not len(open_):
                    continue
                best = best_of_block(ids, _scores(vectors[open_], [own[i] for i in open_], ids, artists), k)
                top_ids[open_], top[open_] = best_of_both((top_ids[open_], top[open_]), best, k)
                least[open_] = np.fmax(least[open_], top[open_, -1])
            kept = ~(top < least[:, None]) & (top != -np.inf)
            found.append(pd.DataFrame({"user_id": part["id"].to_numpy()[np.nonzero(kept)[0]], "artist_id": top_ids[kept], "score": top[kept]}))
        return pd.concat(found) if found else pd.DataFrame({"user_id": [], "artist_id": [], "score": []})

    schema = "user_id INT, artist_id INT, score DOUBLE"
    return wanted.groupBy("chunk", "part").cogroup(sent.groupBy("chunk", "part")).applyInPandas(score, schema)


def top_k_all_users(
    user_factors: DataFrame, item_factors: DataFrame, k: int = 5, block_size: int = 4096, played: DataFrame | None = None
) -> DataFrame:
    """``(user_id, position, artist_id, score)``: the k best artists of every user.

    Factor tables are ``(id, features)``. Of equal scores the smaller artist id comes first, also at the
    cut; NaN ranks above every number. Artists that a user has in ``played`` (``user_id, artist_id``, repeats
    allowed) are left out; a user who has played all of them gets no rows.

    Blocks of about ``block_size`` artists are multiplied with users' vectors, and only those that could
    change a user's result are sent to that user's task. No (user, artist) rows are made but candidates."""
    if item_factors.isEmpty():
        return user_factors.sparkSession.createDataFrame([], "user_id INT, position INT, artist_id INT, score DOUBLE")
    blocks = artist_blocks(item_factors, block_size)
    lists = None if played is None else _played_by_blocks(played, blocks)
    users = _first_block(user_factors, blocks, k, lists)
    best = users.select(F.col("id").alias("user_id"), F.explode(F.arrays_zip("artist_ids", "scores")).alias("best"))
    best = best.select("user_id", F.col("best.artist_ids").alias("artist_id"), F.col("best.scores").alias("score")).filter(F.col("score") != float("-inf"))
    if blocks.count() > 1:
        best = best.unionByName(_other_blocks(users, blocks, k, lists))
    ranked = best.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("artist_id"))).cast("int"))
    return ranked.filter(F.col("position") <= k).select("user_id", "position", "artist_id", "score")


def skipped_share(user_factors: DataFrame, item_factors: DataFrame, k: int = 5, block_size: int = 4096) -> float:
    """The share of all pairs of a user and an artist block that ``top_k_all_users`` doesn't look at."""
    blocks = artist_blocks(item_factors, block_size)
    users = _first_block(user_factors, blocks, k, None)
    looked_at = users.select("last").join(blocks.select("block"), F.col("block") <= F.col("last")).count()
    return 1 - looked_at / max(1, users.count() * blocks.count())
