"""Benchmark items that leaked into training documents."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import per_text, plain_words

K1, B = 1.2, 0.75
SHINGLE = 5
BLOCK = 3
#: Share of the threshold that an item's most widespread words may make up; they aren't looked up.
WIDESPREAD = 0.6
#: Bytes of a text that are searched together.
STRETCH = 1 << 20
LEAK = "array<struct<item:int,score:double,question:double,answer:double>>"


def shared(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's five-word shingles that the passage has; a shorter part is one shingle, none is all there."""
    size = min(SHINGLE, len(part))
    if not size:
        return 1.0
    cut = lambda words: {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    wanted = cut(part)
    return len(wanted & cut(passage)) / len(wanted)


@dataclass
class Collection:
    """What an index needs to know of all items: how many there are, their mean and greatest length, and how many have each word."""

    items: int
    mean: float
    longest: int
    holders: dict[bytes, int]

    @classmethod
    def of(cls, texts: list[str]) -> Collection:
        split = [plain_words(text.encode()) for text in texts]
        sizes = [len(words) for words in split]
        return cls(len(split), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), Counter(word for words in split for word in set(words)))

    def rarity(self, word: bytes) -> float:
        return log(1 + (self.items - self.holders[word] + 0.5) / (self.holders[word] + 0.5))


class ItemIndex:
    """BM25 inverted index of benchmark items, searched with block-max WAND.

    An item's scores are divided by its score against itself, so they run up to about 1 and
    one threshold serves short and long items. Items lie in blocks of BLOCK. Postings
    lead from a word to its highest score in each block, but an item's most widespread words have
    none, as long as they make up a small part of ``threshold``: they are taken to be in every passage.
    So a text costs little more than looking up its words, however many items it has nothing of.
    ``one_text`` marks items whose question and answer are pieces of one text.
    """

    def __init__(
        self, questions: list[str], answers: list[str], one_text: list[bool] | None = None, threshold: float = 0.7, known: Collection | None = None
    ):
        known = known or Collection.of([f"{q} {a}" for q, a in zip(questions, answers)])
        self.threshold = threshold
        self.one_text = one_text or [False] * len(questions)
        self.questions = [plain_words(q.encode()) for q in questions]
        self.answers = [plain_words(a.encode()) for a in answers]
        self.scores: list[dict[bytes, float]] = []
        self.widespread = np.zeros(len(questions) // BLOCK + 1)
        highest: dict[bytes, dict[int, float]] = {}
        for item, parts in enumerate(zip(self.questions, self.answers)):
            count = Counter(sum(parts, []))
            size = count.total()
            score = {w: known.rarity(w) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / (known.mean or 1))) for w, n in count.items()}
            whole = sum(score.values()) or 1.0
            self.scores.append({w: value / whole for w, value in score.items()})
            block, left_out = item // BLOCK, 0.0
            for word in sorted(count, key=known.holders.get, reverse=True):
                value = self.scores[-1][word]
                if left_out + value <= WIDESPREAD * threshold:
                    left_out += value
                else:
                    blocks = highest.setdefault(word, {})
                    blocks[block] = max(blocks.get(block, 0.0), value)
            self.widespread[block] = max(self.widespread[block], left_out)
        self.postings = {w: (np.fromiter(found, np.int64), np.fromiter(found.values(), float)) for w, found in highest.items()}
        self.longest = max(SHINGLE, known.longest)

    def live_blocks(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Passages and item blocks that could reach the threshold, as (passage, block).

        Passage n has the words from n * longest on, twice the longest item's length, so each
        place where an item can stand is whole in one. The bound adds up the highest scores
        of a passage's words and those of the block's widespread words.
        """
        hits = [(place, found) for place, found in enumerate(map(self.postings.get, words)) if found]
        if not hits:
            return []
        blocks, values = (np.concatenate(part) for part in zip(*(found for _, found in hits)))
        passage = np.repeat([place // self.longest for place, _ in hits], [len(found[0]) for _, found in hits])
        count = len(self.widespread)
        keys = np.concatenate([passage * count + blocks, (passage[passage > 0] - 1) * count + blocks[passage > 0]])
        pairs, at = np.unique(keys, return_inverse=True)
        bounds = np.bincount(at, np.concatenate([values, values[passage > 0]])) + self.widespread[pairs % count]
        return [divmod(pair, count) for pair in pairs[bounds >= self.threshold - 1e-9].tolist()]

    def search(self, words: set[bytes], block: int) -> list[tuple[int, float]]:
        """All items of a block that reach the threshold against a passage's words.

        A cursor per word stands at its next item. In order of these, the pivot is the first
        item at which the words so far could reach the threshold together; no earlier
        item can, so cursors skip to it, and it alone is scored.
        """
        lists: dict[bytes, list[tuple[int, float]]] = {}
        for item in range(block * BLOCK, min((block + 1) * BLOCK, len(self.scores))):
            for word in self.scores[item].keys() & words:
                lists.setdefault(word, []).append((item, self.scores[item][word]))
        cursors = [[0, postings, max(value for _, value in postings)] for _, postings in sorted(lists.items())]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]][0])
            bounds = np.cumsum([highest for *_, highest in cursors])
            at = int(np.searchsorted(bounds, self.threshold - 1e-9))
            if at == len(cursors):
                break
            pivot, score = cursors[at][1][cursors[at][0]][0], 0.0
            for cursor in cursors:
                place, postings, _ = cursor
                while place < len(postings) and postings[place][0] <= pivot:
                    score += postings[place][1] if postings[place][0] == pivot else 0.0
                    place += 1
                cursor[0] = place
            if score >= self.threshold:
                found.append((pivot, score))
            cursors = [c for c in cursors if c[0] < len(c[1])]
        return found

    def leaks(self, text: bytes, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items that leaked into a text, each with its best score and its question's and answer's overlap.

        A long text is searched stretch by stretch; each begins with the last words of the one before.
        """
        best: dict[int, tuple[int, float, float, float]] = {}
        start, words = 0, []
        while start < len(text):
            end = text.find(b" ", start + STRETCH) + 1 or len(text)
            words = words[-2 * self.longest :] + plain_words(text[start:end])
            start = end
            for n, block in self.live_blocks(words):
                passage = words[n * self.longest : (n + 2) * self.longest]
                for item, score in self.search(set(passage), block):
                    parts = self.questions[item], self.answers[item]
                    question, answer = (shared(part, passage) for part in parts)
                    if min(question, answer) >= overlap or self.one_text[item] and shared(sum(parts, []), passage) >= overlap:
                        best[item] = max(best.get(item, (item, 0.0, 0.0, 0.0)), (item, score, question, answer))
        return sorted(best.values())


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.7,
    overlap: float = 0.8,
    block_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows ``(doc_id, item_id, score, question_overlap, answer_overlap)``, one per document and leaked item.

    ``items`` has columns ``item_id``, ``question`` and ``answer``, and may have a boolean
    ``one_text``, true where these two are pieces of one text. A passage is a
    candidate for every item with at least ``threshold`` of the item's own BM25 score,
    and a leak if it also holds ``overlap`` of the five-word shingles of both the question and
    the answer (a shorter one as a whole), or of the one text that they come from, so that a
    changed word near its end doesn't hide a copy. Items without words never leak, and null or
    empty texts have no leaks. Items are indexed in parts of about ``block_bytes`` of
    text, so what is sent to the tasks is bounded; each part is one more pass over the
    documents. Words are weighted by their rarity among all items, whatever part these are in.
    """
    one_text = F.coalesce("one_text", F.lit(False)) if "one_text" in items.columns else F.lit(False)
    items = items.select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")), one_text.alias("one_text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("question") + F.octet_length("answer")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    words = _distinct_words(items).checkpoint()
    holders = words.groupBy("word").agg(F.count("*").alias("items"))
    sizes = words.where("word = ''").agg(F.count("*"), F.coalesce(F.avg("size"), F.lit(0.0)), F.coalesce(F.max("size"), F.lit(0))).first()
    found = [_leaks_of_block(docs, rows, _known(rows, holders, *sizes), threshold, overlap, id_col, text_col) for rows in _blocks(items, blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _blocks(items: DataFrame, blocks: int):
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block)


def _distinct_words(items: DataFrame) -> DataFrame:
    """``(word, size)``: each item's different words with its length, and an empty one for the item itself."""

    def prepare():
        split = lambda texts: [plain_words(text) for text in texts]
        return lambda texts: [[["", *sorted({w.decode() for w in words})] if words else [] for words in split(texts)], [len(words) for words in split(texts)]]

    texts = items.select("item_id", F.concat_ws(" ", "question", "answer").alias("text"))
    return per_text(texts, "words array<string>, size int", prepare, id_col="item_id").select(F.explode("words").alias("word"), "size")


def _known(items: DataFrame, holders: DataFrame, count: int, mean: float, longest: int) -> Collection:
    """What is known of all items, for the words of these ones."""
    own = holders.join(_distinct_words(items).select("word"), "word", "left_semi").collect()
    return Collection(count, mean, longest, {row["word"].encode(): row["items"] for row in own})


def _leaks_of_block(
    docs: DataFrame, items: DataFrame, known: Collection, threshold: float, overlap: float, id_col: str, text_col: str
) -> DataFrame:
    table: pd.DataFrame = items.toPandas()
    table = table.loc[np.array([bool(plain_words(f"{q} {a}".encode())) for q, a in zip(table["question"], table["answer"])], bool)]
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(*(table[c].tolist() for c in ("question", "answer", "one_text")), threshold, known))

    def prepare():
        find = lambda text: [dict(zip(("item", "score", "question", "answer"), leak)) for leak in index.value.leaks(text, overlap)]
        return lambda texts: [list(map(find, texts))]

    item_type = items.schema["item_id"].dataType
    ids = docs.sparkSession.createDataFrame([(n, i) for n, i in enumerate(table["item_id"].tolist())], f"item int, item_id {item_type.simpleString()}")
    leaks = per_text(docs, f"leaks {LEAK}", prepare, id_col, text_col).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
    return leaks.join(F.broadcast(ids), "item").select(
        "doc_id", "item_id", "score", F.col("question").alias("question_overlap"), F.col("answer").alias("answer_overlap")
    )


def question_and_answer(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Items with one text, cut into a question and the last quarter of its words as the answer."""
    words = F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * 0.75).cast("int")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    question, answer = part(F.lit(1), cut), part(cut + 1, F.size(words))
    return items.select("item_id", question.alias("question"), answer.alias("answer"), F.lit(True).alias("one_text"))
