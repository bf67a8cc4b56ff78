"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

A word is seen as a few features: its letters, the marks around them, its case,
and whether it repeats a recent word. Each feature has a fixed sparse random
index vector; a feature's vector is its own index vector plus those of the
features it occurs next to in the training texts. A document is the mean of its
words' vectors. Two dense layers in numpy give a logit, and a temperature fitted
on documents left out of training turns it into a calibrated probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import held_out
from tidemark.sources.tables import read_table

SIZE = 64
# Documents that the classifier is fitted on at most.
SAMPLE_DOCUMENTS = 6000
_CODES = 1024
WHOLE_TEXT = ("same word again", "few different words", "unknown shape")
# Words whose places a task remembers, and their greatest length; others are looked up again.
_KNOWN_WORDS = 500_000
_KNOWN_LENGTH = 40
_LETTERS = re.compile(r"[^\W\d_]+")


def _codebook() -> np.ndarray:
    """Fixed sparse rows of entries 1 and -1, in three groups of ``_CODES``."""
    rng = np.random.default_rng(11)
    out = np.zeros((3 * _CODES, SIZE), np.float32)
    for row in out:
        row[rng.choice(SIZE, 2, replace=False)] = rng.choice([-1, 1], 2)
    return out


CODEBOOK = _codebook()


def code_rows(hashes: np.ndarray) -> np.ndarray:
    """The three rows of the codebook, one of each group, that add up to the index vector of each hash."""
    return np.stack([(hashes >> 10 * k) % _CODES + k * _CODES for k in range(3)])


def index_vectors(features: list[str]) -> np.ndarray:
    """The fixed random vector of each feature, made from its hash alone."""
    hashes = np.fromiter((zlib.crc32(f.encode()) for f in features), np.int64, len(features))
    return CODEBOOK[code_rows(hashes)].sum(axis=0)


def shape(word: str) -> str:
    """What a word looks like apart from its letters: case, length and the marks it holds."""
    letters = "".join(_LETTERS.findall(word))
    case = "none" if not letters else "upper" if letters.isupper() and len(letters) > 1 else "other"
    marks = "".join(sorted({c for c in word if not c.isalnum()}))[:4]
    return f"shape {case} {min(len(letters) // 6, 3)} {marks}"


@dataclass
class WordVectors:
    """Vectors of three marks for the whole text, of the words of the training texts and of shapes, then the codebook.

    Any other word has its shape's vector plus its own index vector.
    """

    places: dict[str, int]
    table: np.ndarray

    @classmethod
    def fit(cls, texts: list[str]) -> WordVectors:
        counts = Counter(w for t in texts for w in set(t.split()))
        # A word of a single text says nothing about other texts but by its shape and hash.
        common = sorted(w for w, c in counts.items() if c > 1)
        names = dict.fromkeys([*WHOLE_TEXT, *common, *sorted({shape(w) for w in counts})])
        places = {name: k for k, name in enumerate(names)}
        index = index_vectors(list(names))
        around = np.zeros(index.shape)
        find = _Finder(places)
        for text in texts:
            at = np.fromiter(map(find.__getitem__, text.split()), np.int64)
            at = np.where(at < len(places), at, at >> 32)
            pairs, times = np.unique(at[:-1] * len(places) + at[1:], return_counts=True)
            left, right = pairs // len(places), pairs % len(places)
            np.add.at(around, left, index[right] * times[:, None])
            np.add.at(around, right, index[left] * times[:, None])
        around /= np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
        looks = np.zeros(index.shape)
        looks[[places[w] for w in common]] = index[[places[shape(w)] for w in common]]
        return cls(places, np.concatenate((index + looks + around, CODEBOOK)).astype(np.float32))


class _Finder(dict):
    """The place of each word with a vector of its own; for others, that of the shape and, in the lower 32 bits, the hash."""

    def __init__(self, places: dict[str, int]):
        super().__init__()
        self.places = places

    def __missing__(self, word: str) -> int:
        place = self.places.get(word)
        if place is None:
            place = self.places.get(shape(word), self.places["unknown shape"]) << 32 | zlib.crc32(word.encode())
        if len(self) < _KNOWN_WORDS and len(word) <= _KNOWN_LENGTH:
            self[word] = place
        return place


def pool(text: str | None, vectors: WordVectors, find: _Finder) -> np.ndarray:
    """Mean vector of the words, plus the marks of a text that repeats its words; zeros without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(SIZE, np.float32)
    found = np.fromiter(map(find.__getitem__, words), np.int64, len(words))
    own = len(vectors.places)
    new = found[found >= own]
    used = np.bincount(np.concatenate((found[found < own], new >> 32, own + code_rows(new & 0xFFFFFFFF).ravel())))
    some = np.flatnonzero(used)
    again = sum(map(str.__eq__, words, words[1:])) / len(words)
    few = max(0.0, 1 - len(set(words)) / len(words) ** 0.9)
    marks = vectors.table[[vectors.places["same word again"], vectors.places["few different words"]]]
    return used[some].astype(np.float32) @ vectors.table[some] / len(words) + again * marks[0] + few * marks[1]


@dataclass
class Network:
    """Two dense layers over standardised inputs; ``temperature`` divides the logit."""

    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float = 0.0
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.spread @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -50, 50)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000, seed: int = 3) -> Network:
        """Adam on the log loss of four fifths of the rows; the rest sets the temperature."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        kept, spare = order[len(x) // 5:], order[:len(x) // 5]
        net = cls(x.mean(axis=0), x.std(axis=0) + 1e-2, rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)),
                  np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden))
        z = (x - net.mean) / net.spread
        moments = [np.zeros(s) for s in (net.first.shape, hidden, hidden, ())]
        squares = [np.zeros(s) for s in (net.first.shape, hidden, hidden, ())]
        for step in range(1, steps + 1):
            rows = rng.choice(kept, min(256, len(kept)))
            before = z[rows] @ net.first + net.first_bias
            active = np.maximum(before, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ net.second + net.second_bias, -50, 50))) - y[rows]
            back = np.outer(error, net.second) * (before > 0)
            slopes = [z[rows].T @ back / len(rows) + 1e-3 * net.first, back.mean(axis=0),
                      active.T @ error / len(rows) + 1e-3 * net.second, error.mean()]
            moves = []
            for k, slope in enumerate(slopes):
                moments[k] = 0.9 * moments[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                moves.append(0.003 * moments[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8))
            net.first, net.first_bias = net.first - moves[0], net.first_bias - moves[1]
            net.second, net.second_bias = net.second - moves[2], net.second_bias - moves[3]
        if len(spare):
            logit = net.logit(x[spare])
            scales = np.geomspace(0.25, 16, 80)
            # Labels count as slightly unsure, or a faultless split would ask for endless confidence.
            good = y[spare].sum()
            target = np.where(y[spare] > 0, (good + 1) / (good + 2), 1 / (len(spare) - good + 2))
            losses = [np.mean(np.logaddexp(0, logit / t) - target * logit / t) for t in scales]
            net.temperature = float(scales[int(np.argmin(losses))])
        return net


def fit_classifier(documents: DataFrame, labels: DataFrame, folds: int = 5,
                   most: int = SAMPLE_DOCUMENTS) -> tuple[WordVectors, Network]:
    """Fit on the labelled ``documents`` outside the evaluation fold, ``most`` ids at most.

    ``labels`` has doc_id and quality (0 or 1; other values do not count, of
    differing labels the lower one does). More ids than ``most`` are sampled by
    their hash, so every run takes the same; only the sample's ids are joined
    with the texts. Without any label all scores are 0.5.
    """
    ids = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"), folds))
           .groupBy("doc_id").agg(F.min("quality").alias("quality"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas()
            .sort_values(["doc_id", "text"], kind="stable"))
    texts = [t or "" for t in rows["text"]]
    vectors = WordVectors.fit(texts)
    find = _Finder(vectors.places)
    pooled = np.array([pool(t, vectors, find) for t in texts], np.float64).reshape(-1, SIZE)
    if not len(pooled):
        return vectors, Network(np.zeros(SIZE), np.ones(SIZE), np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1))
    return vectors, Network.fit(pooled, rows["quality"].to_numpy(np.float64))


def add_scores(documents: DataFrame, classifier: tuple[WordVectors, Network], column: str = "score") -> DataFrame:
    """``documents`` with the probability that each whole text is of good quality as a new last column."""
    sent = documents.sparkSession.sparkContext.broadcast(classifier)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors, network = sent.value
        find = _Finder(vectors.places)
        for texts in batches:
            pooled = np.array([pool(t.as_py(), vectors, find) for t in texts], np.float64).reshape(-1, SIZE)
            yield pa.array(network.probability(pooled))

    return documents.withColumn(column, F.arrow_udf(compute, "double")(F.col("text")))


def score_documents(documents: DataFrame, labels: DataFrame, folds: int = 5, limit: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``limit`` on) of every row of ``documents``.

    Null, empty and blank texts are alike: they have no words and share one
    score. Repeated rows are scored each; other columns are ignored.
    """
    classifier = fit_classifier(documents, labels, folds)
    rows = documents.select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "text")
    return add_scores(rows, classifier).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= limit, 1).otherwise(0).alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the evaluation fold."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The rows of ``documents`` that score at least ``limit``, all columns kept.

    Null, empty and blank texts share one score, so all of them stay or none.
    """
    scored = add_scores(documents, fit_classifier(documents, labels), "__quality")
    return scored.where(F.col("__quality") >= limit).select(*documents.columns)
