"""A quality classifier over averaged subword embeddings.

Every word, and every character n-gram of it, has a learned vector in a
hashed table, and so has the fact that a word repeats the one before it. A document is the mean of the vectors of its words' features,
and a softmax layer turns that into the probability of each label. The
vectors and the layer are learned together by stochastic gradient descent on
a bounded sample of labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.subwords import features
from tripscope.llm.text import Words, split_words, text_function

BUCKETS = 1 << 17
GRAMS = (3,)
#: The feature of a word that repeats the word before it, whatever the word is.
AGAIN = BUCKETS
#: At most this many labelled documents of each label are learned from.
PER_LABEL = 700
FOLDS, HELD_OUT_FOLD = 3, 1


class Model(NamedTuple):
    """Feature vectors (buckets by dimensions), the output layer, and its bias."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def feature_logits(self) -> np.ndarray:
        """What each feature adds to the log-odds of label 1: the output layer applied to its vector."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float64)[:, None]


def _again(words: Words) -> np.ndarray:
    """The text of each word that equals the word before it."""
    text = words.text_of_word()
    return text[1:][(words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])]


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of each text with their share of it: text, bucket, share; and texts' offsets into these."""
    words = split_words(texts)
    found = features(words.distinct, BUCKETS, GRAMS)
    order = np.argsort(found.word, kind="stable")
    starts = np.concatenate([[0], np.cumsum(found.per_word())])
    bucket = found.bucket[order]
    per = starts[words.codes + 1] - starts[words.codes]
    text = np.repeat(words.text_of_word(), per)
    at = np.repeat(starts[words.codes] - np.concatenate([[0], np.cumsum(per)[:-1]]), per) + np.arange(per.sum())
    size = BUCKETS + 1
    key, count = np.unique(np.concatenate([text * size + bucket[at], _again(words) * size + AGAIN]), return_counts=True)
    text, bucket = key // size, key % size
    share = count / np.maximum(np.bincount(text, count, len(texts)), 1)[text]
    return text, bucket, share, np.searchsorted(text, np.arange(len(texts) + 1))


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn from labelled texts (labels 0 and 1), in an order that depends only on ``seed``."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2)), np.zeros(2)
    y = np.eye(2)[np.asarray(labels, int)]
    if not len(texts):
        return Model(vectors, output, bias)
    weight = 1 / np.maximum(2 * y.mean(0), 1e-9) @ y.T  # labels count alike however rare they are
    _, bucket, share, offsets = _bags(pa.array(texts, pa.string()))
    output = rng.normal(0, 0.1, (dimensions, 2))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 16)):
            at = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in chosen])
            own = np.repeat(np.arange(len(chosen)), offsets[chosen + 1] - offsets[chosen])
            b, s = bucket[at], share[at]
            hidden = np.stack([np.bincount(own, vectors[b, k] * s, len(chosen)) for k in range(dimensions)], 1)
            logits = hidden @ output + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - y[chosen]) * weight[chosen, None] / len(chosen)
            back = error @ output.T
            output -= step * 10 * hidden.T @ error
            bias -= step * error.sum(0)
            # A feature's share of a long text is tiny, so its vector takes a step as if it were the mean's own.
            scale = step * 50 * s
            for k in range(dimensions):
                np.subtract.at(vectors[:, k], b, (scale * back[own, k]).astype(np.float32))
    return Model(vectors, output, bias)


def fit(labelled: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Learn from ``labelled`` (doc_id, text, label), from at most ``per_label`` documents of each label."""
    rows = labelled.where("label in (0, 1)").select("doc_id", "text", "label").orderBy("label", "doc_id", "text").collect()
    return train([r.text or "" for r in rows], [r.label for r in rows])


def sample_labelled(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """The texts of at most ``per_label`` documents of each label; ``labels`` has doc_id and label."""
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = tables.labelled_sample(known.distinct(), "label", "doc_id", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # two labels: 2 x per_label rows at most


def score(docs: DataFrame, model: Model, text: str = "text", *, keep_text: bool = False, into: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 as column ``into``, and with its text only if that is to be kept.

    A null, empty or blank text has no features, and gets the score that the
    bias alone gives. Repeated rows each get the same score.
    """
    table, bias = model.feature_logits().astype(np.float32), float(model.bias[1] - model.bias[0])

    def logistic(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        found = features(words.distinct, BUCKETS, GRAMS)
        again = np.bincount(_again(words), minlength=len(texts))
        total = words.sums(found.word_sums(table)[:, 0]) + again * float(table[AGAIN, 0])
        n = words.sums(found.per_word()) + again
        return pa.array(1 / (1 + np.exp(-(total / np.maximum(n, 1) + bias))))

    scored = docs.withColumn(into, text_function(logistic, "double")(F.col(f"`{text}`")))
    return scored if keep_text else scored.drop(text)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fold."""
    docs = tables.read(spark, folder, "documents")
    labels = tables.read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = tables.fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = fit(sample_labelled(docs, labels.where(~held_out)))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
