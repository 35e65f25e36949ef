"""Artists whose names are one typing error away from a more played artist's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.names import name_key, rated_artists


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def with_equal_half(best: DataFrame) -> DataFrame:
    """The rows whose name could be near another one, with few others.

    One error leaves the first or the second half of a name as it was. So a name stays only if
    it shares a half with a name of equal length, or with one that is a character shorter or
    longer, both being halved as the shorter one is."""
    length = F.char_length("key")

    def halves(size: Column, own: bool) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        texts = F.substring("key", F.lit(1), half), F.substring("key", length - (size - half) + 1, size - half)
        return [F.struct(F.xxhash64(size, F.lit(side), text).alias("half"), F.lit(own).alias("own")) for side, text in enumerate(texts)]

    parts = best.select("artist_id", F.inline(F.array(*halves(length, True), *halves(length - 1, False))))
    shared = parts.groupBy("half").agg(F.count(F.lit(1)).alias("names"), F.bool_or("own").alias("own")).where("names > 1 and own")
    return best.join(parts.join(shared, "half", "left_semi"), "artist_id", "left_semi")


def near_names(best: DataFrame) -> DataFrame:
    """``(key, good_id, good_plays)``: for each name the most played artist whose name is near it.

    ``best`` has one row ``(key, artist_id, plays)`` per name. Two names are near if inserting,
    removing or replacing one character turns one into the other. Names that differ in one
    replaced character are equal once it is cut out of both, and an inserted one leaves the
    shorter name. So every name that shares a half with another one is compared by its cuts, as many
    as it has characters, and of the names that share a cut only the two most played are looked at.
    Cuts are compared by their digests, since those of a long name would hold its text many times over.
    """
    name = F.col("key")
    likely = with_equal_half(best).checkpoint()
    rest = F.concat(F.substring(name, F.lit(1), F.col("cut") - 1), F.substring(name, F.col("cut") + 1, F.char_length(name)))
    cuts = (
        likely.withColumn("cut", F.explode(F.sequence(F.lit(1), F.char_length(name))))
        .select("artist_id", "plays", "cut", _digest(rest).alias("rest"))
        .repartition("rest")
    )
    alike = Window.partitionBy("rest", "cut").orderBy(F.desc("plays"), "artist_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    artist = F.struct(F.col("artist_id").alias("good_id"), F.col("plays").alias("good_plays"))
    ranked = cuts.select("artist_id", F.first(artist).over(alike).alias("first"), F.nth_value(artist, 2).over(alike).alias("second"))
    other = F.when(F.col("first.good_id") != F.col("artist_id"), F.col("first")).otherwise(F.col("second"))
    replaced = ranked.select("artist_id", other.alias("good")).where("good is not null").select("artist_id", "good.*")

    shorter = likely.select(_digest(name).alias("rest"), F.col("artist_id").alias("short_id"), F.col("plays").alias("short_plays"))
    both = F.array(
        F.struct("artist_id", F.col("short_id").alias("good_id"), F.col("short_plays").alias("good_plays")),
        F.struct(F.col("short_id").alias("artist_id"), F.col("artist_id").alias("good_id"), F.col("plays").alias("good_plays")),
    )
    inserted = cuts.join(shorter, "rest").select(F.inline(both))
    most = F.max(F.struct("good_plays", (-F.col("good_id").cast("bigint")).alias("low_id"))).alias("most")
    found = replaced.unionByName(inserted).groupBy("artist_id").agg(most)
    return likely.join(found, "artist_id").select(
        "key", (-F.col("most.low_id")).cast("int").alias("good_id"), F.col("most.good_plays").alias("good_plays")
    )


def suggest_misspelt_artists(names: DataFrame, plays: DataFrame, alias_map: DataFrame, min_length: int = 10) -> DataFrame:
    """Candidates for new aliases: rows ``(bad_id, good_id, bad_name, good_name, bad_plays, good_plays, known)``.

    ``names`` has one name per artist. An artist is listed if another one with more plays
    has a name that differs in exactly one character; case, outer and repeated white
    space and the encoding of accents don't count. ``good_id`` is the most played of
    these, of equals the smallest id, and may be listed itself. Names of fewer than
    ``min_length`` characters are left out, since they are often near by chance. ``known`` says
    whether the alias map already joins the two.
    """
    artists = rated_artists(names, plays, alias_map, name_key(F.col("name"), "NFC")).where(F.char_length("key") >= min_length).checkpoint()
    first = F.min_by("artist_id", F.struct(-F.col("plays"), F.col("artist_id"))).alias("artist_id")
    near = near_names(artists.groupBy("key").agg(first, F.max("plays").alias("plays")))
    good = artists.select(F.col("artist_id").alias("good_id"), F.col("name").alias("good_name"), F.col("canonical").alias("good_canonical"))
    return (
        artists.join(near, "key")
        .where("good_plays > plays")
        .join(good, "good_id")
        .select(
            F.col("artist_id").alias("bad_id"),
            "good_id",
            F.col("name").alias("bad_name"),
            "good_name",
            F.col("plays").alias("bad_plays"),
            "good_plays",
            (F.col("canonical") == F.col("good_canonical")).alias("known"),
        )
    )
