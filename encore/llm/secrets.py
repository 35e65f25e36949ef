"""Secrets in texts: plain patterns, and weaker parts that count only together."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Patterns that are secrets by themselves: kind, pattern, group to measure, least length of it, role.
STRONG = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)" + VALUE, 2, 6, "secret"),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
]
#: Parts that are no secret alone: the pieces of a credential that has several.
WEAK = [
    ("key", r"(?i)\b(pwd|pass|passphrase|credentials?|(?:secret|access|private|auth)_?key)" + VALUE, 2, 6, "secret"),
    ("user", r"(?i)\b(user|username|user_?id|login|client_?id|account|access_?key_?id)" + VALUE, 2, 3, "identifier"),
    ("endpoint", r"""\b(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?)""", 0, 7, "endpoint"),
]
ORDER = [kind for kind, *_ in STRONG + WEAK]
BLOCK = 256
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(array: Column) -> Column:
    """The array cut into arrays of BLOCK elements; itself if it is empty."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.slice(array, first, BLOCK))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of 0 and all numbers before each one, and at last of all numbers.

    An array that grows by one element is copied each time, so this goes block by block.
    """
    add = lambda found, x: F.concat(found, F.array(combine(F.element_at(found, -1), x)))
    within = lambda part: F.aggregate(part, F.array(F.lit(0)), add)

    def joined(blocks: Column) -> Column:
        before = within(F.transform(blocks, lambda part: F.element_at(part, -1)))
        moved = lambda first: F.transform(blocks, lambda part, n: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: combine(F.get(first, n), x)))
        return _let(before, lambda first: F.concat(F.flatten(moved(first)), F.array(F.element_at(first, -1))))

    return _let(F.transform(_in_blocks(numbers), within), joined)


def _spans(text: Column, rule: tuple) -> Column:
    """Spans of a pattern's leftmost matches that don't overlap, in code points, end exclusive.

    Matches whose measured group is too short are dropped after matching. Positions are
    running sums over the matches and the text between them.
    """
    kind, pattern, group, least, _ = rule
    whole, measured = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.zip_with(
        F.slice(F.split(text, pattern), 1, F.size(whole)),
        F.arrays_zip(whole.alias("match"), measured.alias("part")),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), F.length(found["match"]).alias("match"), F.length(found["part"]).alias("part")),
    )

    def placed(steps: Column) -> Column:
        ends = _running(F.transform(steps, lambda s: s["gap"] + s["match"]), lambda a, b: a + b)

        def span(step: Column, n: Column, before: Column) -> Column:
            start = F.get(before, n) + step["gap"]
            return F.struct(start.alias("start"), F.lit(ORDER.index(kind)).alias("rank"), (start + step["match"]).alias("end"), step["part"].alias("part"))

        return _let(ends, lambda before: F.transform(steps, lambda step, n: span(step, n, before)))

    found = F.filter(_let(steps, placed), lambda s: s["part"] >= least)
    plain = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    return F.when(text.rlike(pattern), plain).otherwise(F.array().cast(SPAN))


def _joined(text: Column, rules: list[tuple]) -> Column:
    return F.array_sort(F.concat(*(_spans(text, rule) for rule in rules)))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def _linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complementary part within ``scope`` characters, as ``(doc_id, text_key, linked)``.

    A part complements another if their roles differ and one of them is a secret. Each
    part is entered in all stretches of ``scope`` characters that its scope touches, and a
    weak part is matched in all stretches that it touches itself, so work is linear in
    the text, however many parts it has and however long they are.
    """
    roles = F.array(*(F.lit(role) for *_, role in STRONG + WEAK))
    part = parts.select("doc_id", "text_key", F.explode("parts").alias("part")).select("doc_id", "text_key", "part.*")
    part = part.withColumn("role", F.element_at(roles, F.col("rank") + 1))
    stretches = lambda around: F.explode(F.sequence(F.floor(F.greatest(F.col("start") - around, F.lit(0)) / scope), F.floor((F.col("end") + around) / scope)))
    near = part.withColumn("stretch", stretches(scope)).alias("n")
    weak = part.where(F.col("rank") >= len(STRONG)).withColumn("stretch", stretches(0)).alias("w")
    together = [
        F.col("n.doc_id").eqNullSafe(F.col("w.doc_id")),
        F.col("n.text_key") == F.col("w.text_key"),
        F.col("n.stretch") == F.col("w.stretch"),
        F.col("n.role") != F.col("w.role"),
        (F.col("n.role") == "secret") | (F.col("w.role") == "secret"),
        F.col("n.start") - F.col("w.end") <= scope,
        F.col("w.start") - F.col("n.end") <= scope,
    ]
    linked = weak.join(near, reduce(Column.__and__, together), "left_semi")
    return linked.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))


def find_secrets(docs: DataFrame, scope: int = 120, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, text_key, strong, spans)``, one per input row.

    ``strong`` are the spans of the STRONG patterns, ``spans`` these and the weak parts
    that stand within ``scope`` characters of a complementary one: a user name or an
    endpoint near a secret, or a secret near one of them. Spans are sorted by start,
    then kind. ``text_key`` hashes the text, so rows that share an id keep their own
    spans. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weak_secret = _spans(text, WEAK[0])
    found = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("doc_id", "text", F.xxhash64(text).alias("text_key"), _joined(text, STRONG).alias("strong"), weak_secret.alias("keys"))
        .withColumn("parts", F.when(F.size("strong") + F.size("keys") > 0, F.concat("strong", "keys", _joined(text, WEAK[1:]))))
        .select("doc_id", "text_key", "strong", "parts")
        .checkpoint()
    )
    several = F.exists("parts", lambda p: p["rank"] >= len(STRONG)) & (F.size("parts") > 1)
    linked = _linked_parts(found.where(several).select("doc_id", "text_key", "parts").distinct(), scope)
    same = F.col("f.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("f.text_key") == F.col("l.text_key"))
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPAN))))
    return found.alias("f").join(linked.alias("l"), same, "left").select("f.doc_id", "f.text_key", "strong", spans.alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with each span, or run of spans that overlap, replaced by a mark.

    ``spans`` are sorted by start. The pieces between them are cut out of longer stretches of the
    text, since finding a place in a text takes time in proportion to it.
    """

    def pieces(reach: Column) -> Column:
        gaps = F.transform(spans, lambda s, n: F.struct(F.get(reach, n).alias("from"), s["start"].alias("to")))
        rest = F.struct(F.element_at(reach, -1).alias("from"), F.length(text).alias("to"))
        return F.filter(F.concat(gaps, F.array(rest)), lambda p: p["from"] <= p["to"])

    def cut(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["from"], F.element_at(block, -1)["to"]
        stretch = F.substring(text, first + 1, last - first)
        return _let(stretch, lambda t: F.transform(block, lambda p: F.substring(t, p["from"] - first + 1, p["to"] - p["from"])))

    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    kept = _let(_let(reach, pieces), lambda found: F.flatten(F.transform(_in_blocks(found), cut)))
    return F.when(F.size(spans) > 0, F.array_join(kept, mark)).otherwise(text)
