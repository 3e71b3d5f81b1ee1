"""Toxic texts by a support vector machine on subsequences of characters.

Two words are alike as far as they share subsequences of three or four characters, gaps allowed but
discounted, so an insult with other endings or with characters put in between stays close to
itself. Training words from labelled sentences are described by their likeness to landmark words
(Nystroem's approximation of the kernel). As the machine is linear in the landmarks, and each of
those in its subsequences, it folds into one weight for each subsequence: scoring a word takes
as long with many landmarks as with one. A text is judged by its worst words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.llm.worker_cache import give_back, keep

#: Where a subsequence's other characters stand after its first; what a gap leaves of its weight.
STEPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
DECAY = 0.5
SLOTS = 1 << 18
#: Characters that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
LANDMARKS = 256
#: The most texts of either label that training reads.
SAMPLE = 6000


def words_of(text: str) -> set[str]:
    """The text's distinct words in lower case, and runs of single characters joined to words."""
    words = text.lower().split()
    found, run = set(words), []
    if sum(map(len, found)) < 2 * len(found) or any(len(w) == 1 for w in found):
        for word in [*words, "  "]:
            if len(word) == 1:
                run.append(word)
            else:
                if len(run) > 3:
                    found.add("".join(run))
                run = []
    return found


def letters_of(word: str) -> str:
    """A word's letters, with look-alikes read as letters where it has letters too."""
    if not word.isalpha():
        if any(c.isalpha() for c in word):
            word = word.strip("0123456789.,;:!?").translate(LOOKALIKES)
        word = "".join(filter(str.isalpha, word))
    return word


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every gapped subsequence of every word: the word's number, a slot, and a weight.

    Words have a mark at either end. Each word's weights have a square sum of 1.
    """
    text = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    of = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    rows, slots, weights = [], [], []
    for steps in STEPS:
        last = steps[-1]
        at = np.flatnonzero(of[last:] == of[: len(of) - last]) if len(of) > last else np.zeros(0, np.int64)
        mixed = text[at] + np.uint64(len(steps) << 32)
        for step in steps:
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + text[at + step]
        rows.append(of[at])
        slots.append(((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(46)).astype(np.int64))
        weights.append(np.full(len(at), DECAY ** (last - len(steps))))
    row, weight = np.concatenate(rows), np.concatenate(weights)
    norm = np.sqrt(np.bincount(row, weight**2, minlength=len(words)))
    return row, np.concatenate(slots), weight / norm[row]


@dataclass
class Model:
    """Weights of subsequences, and how a text's worst words make its score."""

    weights: np.ndarray
    bias: float
    text_weights: np.ndarray = field(default_factory=lambda: np.array([3.0, 0.0, 0.0]))

    def score_words(self, words: list[str]) -> np.ndarray:
        """Above 0 where a word is more like the insults than like other words."""
        scores = [np.zeros(0)]
        for at in range(0, len(words), 10_000):
            part = [letters_of(w) for w in words[at : at + 10_000]]
            row, slot, weight = subsequences(part)
            scores.append(np.bincount(row, self.weights[slot] * weight, minlength=len(part)) + self.bias)
        return np.concatenate(scores)


class TextScorer:
    """Finds the worst words of texts, through a bounded cache of words."""

    def __init__(self, model: Model, most: int = 300_000):
        self.model, self.most = model, most
        self.known: dict[str, float] = {}

    def worst(self, texts: list[str]) -> np.ndarray:
        """For each text its highest word score and the logarithm of 1 + the sum of those above 0."""
        out = np.zeros((len(texts), 2))
        for k, text in enumerate(texts):
            words = words_of(text)
            if new := list(words.difference(self.known)):
                if len(self.known) > self.most:
                    self.known.clear()
                    new = list(words)
                self.known.update(zip(new, self.model.score_words(new).tolist()))
            scores = list(map(self.known.__getitem__, words))
            out[k] = max(scores, default=-1.0), np.log1p(sum(s for s in scores if s > 0))
        return out


def _newton(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float, gradient) -> np.ndarray:
    """Minimises a smooth loss of the margins plus a ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        slope, curve = gradient(y * (x @ w))
        step = np.linalg.solve((x * (importance * curve)[:, None]).T @ x + penalty * np.eye(x.shape[1]), x.T @ (importance * slope * y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = margin < 1
    return np.where(inside, margin - 1, 0.0), inside.astype(float)


def _logistic(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
    return -p, p * (1 - p)


def train_words(toxic: list[tuple[str, float]], clean: list[tuple[str, float]], penalty: float = 0.01) -> Model:
    """The machine on words with their importance; the first words of either list are the landmarks."""
    words = [w for w, _ in toxic + clean]
    landmarks = [w for w, _ in toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]]
    row, slot, weight = subsequences(landmarks)
    held = np.unique(slot)  # other subsequences are in no landmark
    table = np.zeros((len(held) + 1, len(landmarks)), np.float32)
    np.add.at(table, (np.searchsorted(held, slot), row), weight)

    def likeness(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)), np.float32)
        for at in range(0, len(words), 250):
            row, slot, weight = subsequences(words[at : at + 250])
            place = np.searchsorted(held, slot)
            shared = np.append(held, -1)[place] == slot
            row, place, weight = row[shared], place[shared], weight[shared].astype(np.float32)
            order = np.argsort(row, kind="stable")
            starts = np.flatnonzero(np.diff(row[order], prepend=-1))
            if len(starts):
                out[at + row[order][starts]] = np.add.reduceat(table[place[order]] * weight[order][:, None], starts)
        return out

    values, vectors = np.linalg.eigh(likeness(landmarks))
    used = values > 1e-4
    root = vectors[:, used] / np.sqrt(values[used])
    x = np.hstack([likeness(words) @ root, np.ones((len(words), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    importance = np.concatenate([np.array([n for _, n in part]) / sum(n for _, n in part) * 1000 for part in (toxic, clean)])
    w = _newton(x, y, importance, penalty, _squared_hinge)
    weights = np.zeros(SLOTS)
    weights[held] = table[:-1] @ (root @ w[:-1])
    return Model(weights, float(w[-1]))


def _words(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({letters_of(w) for w in words_of(t.as_py() or "")} - {""}) for t in texts], pa.list_(pa.string()))


def train(labelled: DataFrame, sample: int = SAMPLE, most_words: int = 20_000) -> Model:
    """Learns from texts with toxic = 1 or 0.

    ``labelled`` has text and toxic, and should hold some thousand rows of either: ``sample``
    bounds the rows of either label that are used. Spark counts in how many of either each word
    stands. Words of toxic texts too often to be chance (a log-likelihood ratio of 10) are the
    positive examples, the commonest of the others the negative ones, up to ``most_words`` of
    each. Rows with a NULL are skipped.
    Without examples of both labels every text scores low.
    """
    rows = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    by_hash = F.xxhash64("text")
    rows = rows.where("toxic = 1").orderBy(by_hash).limit(sample).unionByName(rows.where("toxic = 0").orderBy(by_hash).limit(sample))
    rows = rows.persist()
    n = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = rows.select("toxic", F.explode(F.arrow_udf(_words, "array<string>")("text")).alias("word"))
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (n.get(0, 0) + 1) / (n.get(1, 0) + 1)
    expected = (F.col("toxic") + F.col("clean")) * n.get(1, 0) / max(1, sum(n.values()))
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (F.col("toxic") + F.col("clean") - expected))).otherwise(0)
    toxic = counts.where((F.col("toxic") > 0) & (odds >= 5) & (surprise >= 10)).orderBy(F.desc("toxic"), "word").limit(most_words)
    clean = counts.where((F.col("clean") >= 1) & (odds < 3)).orderBy(F.desc("clean"), "word").limit(most_words)
    toxic, clean = ([(r.word, float(r[c])) for r in part.collect()] for part, c in ((toxic, "toxic"), (clean, "clean")))
    if not toxic or not clean:
        rows.unpersist()
        return Model(np.zeros(SLOTS), -1.0)
    model = train_words(toxic, clean)
    texts = rows.select("toxic", _worst(model)("text").alias("worst")).collect()
    rows.unpersist()
    x = np.array([[*r.worst, 1.0] for r in texts])
    y = np.array([2.0 * r.toxic - 1 for r in texts])
    model.text_weights = _newton(x, y, np.ones(len(y)), 0.01, _logistic)
    return model


def _worst(model: Model):
    key = ("toxic words", hashlib.sha256(model.weights.tobytes()).digest(), model.bias)

    @F.arrow_udf("array<double>")
    def worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = keep(key, lambda: TextScorer(model))
        for texts in batches:
            yield pa.array(scorer.worst([t.as_py() or "" for t in texts]).tolist(), pa.list_(pa.float64()))
        give_back()

    return worst


def toxicity(text: Column | str, model: Model) -> Column:
    """How likely each whole text is toxic, from 0 to 1; NULL and empty texts get the score of harmless ones."""
    a, b, c = (float(w) for w in model.text_weights)
    return F.transform(F.array(_worst(model)(text)), lambda v: 1 / (1 + F.exp(-(v[0] * a + v[1] * b + c))))[0]
