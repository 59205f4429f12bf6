"""Text quality classifier: supervised subword embeddings trained by stochastic gradient descent.

A word's vector is the mean of the learned vectors of the hashed word and of its
hashed character n-grams; a document's vector is the mean over its words, with one
more shared vector for each word that repeats the word before it.  A softmax over
two outputs gives the probability of the good class.  Since all steps before the
softmax are linear, scoring needs one number per word, which each process caches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table

BUCKETS = 1 << 17
REPEAT = 0
MIX = np.uint64(0x9E3779B97F4A7C15)
SAMPLE_ROWS = 2000
HELD_OUT_PARTS, HELD_OUT = 3, 1


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its 3- and 4-character n-grams, word boundaries marked.

    Returns the buckets and, for each, the position of its word in ``words``.
    """
    marked = "".join([f"<{word}>" for word in words])
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]
    powers = np.cumprod(np.full(int(lengths.max()), MIX, np.uint64))
    hashes, owners = [np.add.reduceat(codes * powers[place], starts)], [np.arange(len(words))]
    for n in (3, 4):
        inside = np.flatnonzero(place + n <= lengths[owner])
        hashes.append(sum(codes[inside + i] * powers[i] for i in range(n)) + np.uint64(n))
        owners.append(owner[inside])
    spread = (np.concatenate(hashes) * MIX) >> np.uint64(40)
    return (1 + spread % np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A document as distinct buckets and their weights, which sum to 1 unless it has no words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    times = Counter(words)
    repeats = sum(map(eq, words, words[1:]))
    ids, owner = word_features(list(times))
    each = (np.fromiter(times.values(), np.float64, len(times)) / np.bincount(owner))[owner]
    buckets, at = np.unique(np.append(ids, REPEAT), return_inverse=True)
    weights = np.bincount(at, np.append(each, repeats)) / (len(words) + repeats)
    return buckets, weights.astype(np.float32)


class QualityModel:
    """Probability that a text is good; an untrained model answers 0.5 for every text."""

    def __init__(self, features: np.ndarray | None = None, bias: float = 0.0, cached_words: int = 500_000):
        self.features = np.zeros(BUCKETS, np.float32) if features is None else features
        self.bias, self.cached_words = bias, cached_words
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def logit(self, text: str) -> float:
        words = text.split()
        if not words:
            return self.bias
        if len(self.words) > self.cached_words:
            self.words.clear()
        known = self.words
        if new := list(set(words).difference(known)):
            ids, owner = word_features(new)
            known.update(zip(new, np.bincount(owner, self.features[ids]) / np.bincount(owner), strict=True))
        total = sum(map(known.__getitem__, words))
        repeats = sum(map(eq, words, words[1:]))
        return self.bias + float(total + repeats * self.features[REPEAT]) / (len(words) + repeats)

    def scores(self, texts: pd.Series) -> pd.Series:
        logits = np.array([self.logit(text or "") for text in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))


def train(texts: list[str], labels: list[int], size: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 5) -> QualityModel:
    """Fit word and n-gram vectors and a two-way softmax by SGD with a falling step size."""
    if not texts:
        return QualityModel()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    rows = [(*text_features(text), int(label)) for text, label in zip(texts, labels, strict=True)]
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, weights, label = rows[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = weights @ vectors[buckets]
            odds = np.exp((scores := hidden @ output + bias) - scores.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # A document's weights are small, so its vectors take a step scaled to the weights' size.
            vectors[buckets] -= np.outer(step * weights / max(float(weights @ weights), 1e-6) ** 0.5, back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a fixed third of all keys."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % HELD_OUT_PARTS == HELD_OUT


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on about ``sample_rows`` labelled documents, drawn by hash of the key.

    Held-out keys, null labels and documents without a label take no part.  With
    no labelled row left the model is untrained.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    known = usable.select("doc_id", "quality")
    share = sample_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about sample_rows pairs of numbers, so they fit any executor.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = texts.toPandas().sort_values(["doc_id", "text", "quality"])
    return train(rows["text"].tolist(), rows["quality"].tolist())


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Score between 0 and 1 of a text column; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield shared.value.scores(texts)

    return score(F.col(text))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and class of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least one half, with their columns unchanged."""
    model = fit_quality(docs, labels)
    return docs.where(quality_score(spark, model) >= 0.5)
