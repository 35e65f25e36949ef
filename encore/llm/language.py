"""Language of texts, word by word, with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.sampling import hashed_sample
from encore.llm.texts import WordTable, per_text, plain_words

FEATURES = 1 << 18
CHAIN = 64
#: Words whose scores a task remembers, in about 60 MB.
KNOWN_WORDS = 250_000
#: Three-byte pieces of a word that become features.
PIECES = 60
FEW_CHARACTERS = re.compile(rb"(?:[^\x80-\xbf][\x80-\xbf]*){1,4}")
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def short_words(text: bytes) -> list[bytes]:
    """Words of a text; one with characters beyond ASCII that is too long to be read whole is cut every four characters.

    Scripts without spaces write whole lines as one such word.
    """
    words = plain_words(text)
    if max(map(len, words), default=0) <= PIECES:
        return words
    return [part for w in words for part in ([w] if len(w) <= PIECES or w.isascii() else FEW_CHARACTERS.findall(w))]


def typical_words(runs: list[tuple[list[bytes], str]], least: int = 5, share: float = 0.95) -> dict[bytes, str]:
    """Lexicon: the language of each word of which ``share`` of its ``least`` or more runs have one language."""
    found: dict[bytes, Counter] = {}
    for words, language in runs:
        for word in set(words):
            found.setdefault(word, Counter())[language] += 1
    top = ((word, counts.total(), *counts.most_common(1)[0]) for word, counts in found.items())
    return {word: language for word, total, language, n in top if total >= least and n >= share * total}


def word_features(word: bytes, lexicon: dict[bytes, str]) -> list[int]:
    """Hashed features of a word: itself, its beginnings and ends, its three-byte pieces, and its language in the lexicon."""
    edged = b"^" + word + b"$"
    parts = [b"=" + word, *(b"<" + word[:n] for n in (1, 2, 4)), *(b">" + word[-n:] for n in (1, 2, 4))]
    parts += [edged[i : i + 3] for i in range(min(len(edged) - 2, PIECES))]
    if word in lexicon:
        parts.append(b"@" + lexicon[word].encode())
    return [crc32(part) % FEATURES for part in parts]


def emissions(words: list[bytes], weights: np.ndarray, lexicon: dict[bytes, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each word for each language, and the features and starts they come from."""
    features = [word_features(w, lexicon) for w in words]
    starts = np.cumsum([0, *map(len, features)])[:-1]
    flat = np.fromiter((f for word in features for f in word), np.int64)
    return np.add.reduceat(weights[flat], starts, axis=0), flat, starts


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and expected transitions, summed.

    ``scores`` has the shape (chains, words, languages). All chains advance together.
    """
    chains, size, count = scores.shape
    local, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, size):
        now = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((count, count))
    for t in range(size - 1, 0, -1):
        ahead = local[:, t] * backward[:, t]
        joint = forward[:, t - 1, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = ahead @ step.T
        backward[:, t - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[bytes, str]


def fit(chains: list[tuple[list[bytes], str]], rounds: int = 3, batch: int = 64, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit the field on runs of words, each in one language.

    Runs are shuffled and joined in twos, so most training chains switch language once, as
    code-switched text does, and the transitions learn how rarely that happens within a run.
    Gradients of the likelihood come from forward-backward; steps shrink per feature.
    """
    languages = sorted({language for _, language in chains})
    count, lexicon = len(languages), typical_words(chains)
    weights, transitions = np.zeros((FEATURES, count)), np.zeros((count, count))
    seen, seen_moves = np.full((FEATURES, 1), 1e-3), 1e-3
    random = np.random.default_rng(seed)
    size = min((len(words) for words, _ in chains), default=0)
    for _ in range(rounds if count > 1 else 0):
        order = random.permutation(len(chains))
        order = order[: len(order) // 2 * 2].reshape(-1, 2)
        for start in range(0, len(order), batch):
            pairs = order[start : start + batch]
            words = [w for pair in pairs for i in pair for w in chains[i][0][:size]]
            gold = np.array([[languages.index(chains[i][1]) for i in pair] for pair in pairs]).repeat(size, axis=1)
            scores, flat, starts = emissions(words, weights, lexicon)
            found, moves = forward_backward(scores.reshape(len(pairs), 2 * size, count), transitions)
            wrong = (found - np.eye(count)[gold]).reshape(-1, count)
            used, at = np.unique(flat, return_inverse=True)
            gradient = np.zeros((len(used), count))
            np.add.at(gradient, at, wrong.repeat(np.diff(np.append(starts, len(flat))), axis=0))
            seen[used] += (gradient**2).sum(axis=1, keepdims=True)
            weights[used] -= rate * gradient / np.sqrt(seen[used])
            np.subtract.at(moves, (gold[:, :-1], gold[:, 1:]), 1)
            seen_moves += (moves**2).sum()
            transitions -= rate * moves / np.sqrt(seen_moves)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32), lexicon)


class Labeller:
    def __init__(self, model: LanguageModel):
        self.model, self.count = model, len(model.languages)
        self.table = WordTable(lambda words: [row.tobytes() for row in emissions(words, model.weights, model.lexicon)[0]], KNOWN_WORDS)

    def probabilities(self, split: list[list[bytes]]) -> list[np.ndarray]:
        """Per text, the probability of each language at each word; chains of up to CHAIN words."""
        scores = np.frombuffer(b"".join(self.table.join(split)), np.float32).reshape(-1, self.count)
        sizes = [len(words) for words in split]
        padded = [-(-n // CHAIN) * CHAIN for n in sizes]
        place = np.concatenate([np.arange(n) + first for n, first in zip(sizes, np.cumsum([0, *padded]))])
        chains = np.zeros((sum(padded), self.count), np.float32)
        chains[place] = scores
        found = np.concatenate(
            [forward(part, self.model.transitions) for part in np.array_split(chains.reshape(-1, CHAIN, self.count), len(chains) // 200_000 + 1)]
        )
        return np.split(found.reshape(-1, self.count)[place], np.cumsum(sizes)[:-1])

    def __call__(self, texts: list[bytes]) -> list[list]:
        labels, scores = ["und"] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if ASCII_LETTER.search(t) or any(c.isalpha() for c in t.decode())]
        if lettered and self.count:
            for i, found in zip(lettered, self.probabilities([short_words(texts[i]) for i in lettered])):
                mean = found.mean(axis=0, dtype=float)
                labels[i], scores[i] = self.model.languages[int(mean.argmax())], min(1.0, float(mean.max()))
        return [labels, scores]


def forward(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return forward_backward(scores, transitions)[0]


def training_runs(docs: DataFrame, max_docs: int, run_words: int = 16, runs_per_doc: int = 4) -> list[tuple[list[bytes], str]]:
    """Runs of words spread over whole texts, of at most about ``max_docs`` documents with a language.

    A text shorter than a run is repeated until it fills one.
    """

    def prepare():
        def cut(text: bytes) -> list[str]:
            words = short_words(text)
            if len(words) < run_words:
                words = (words * run_words)[:run_words]
            places = np.linspace(0, len(words) - run_words, runs_per_doc).astype(int) if words else []
            return [b" ".join(words[i : i + run_words]).decode() for i in dict.fromkeys(places)]

        return lambda texts: [[cut(t) for t in texts]]

    chosen = hashed_sample(docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text"), "doc_id", max_docs)
    runs = per_text(chosen, "runs array<string>", prepare, id_col="lang").select(F.explode("runs").alias("run"), F.col("doc_id").alias("lang"))
    return [(row["run"].encode().split(), row["lang"]) for row in runs.distinct().orderBy("lang", "run").collect()]


def identify_languages(docs: DataFrame, labelled: DataFrame, max_docs: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, lang_pred, score)``, one per input row.

    Each word gets a probability for every language of ``labelled`` (columns ``doc_id``,
    ``text``, ``lang``), of which about ``max_docs`` rows at most are learned from. The
    text's language is the one with the highest mean, which is the score. Null texts and
    texts without a letter are ``und`` with score 0, and so is every text if nothing is
    labelled.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(training_runs(labelled, max_docs)))
    return per_text(docs, "lang_pred string, score double", lambda: Labeller(model.value), id_col, text_col)
