"""Toxicity by a linear classifier over character n-grams scaled with naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed into a fixed number of
buckets. A bucket's log-count ratio tells how much more often toxic texts hold
it than others. The buckets with the most telling ratios become features: each
counts with its ratio where the text holds it, and logistic regression weighs
them. Labelled texts decide both; nothing else about a document is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

SIZES = (3, 4, 5, 6)  # bytes of an n-gram; letters beyond ASCII take two or more
BUCKET_BITS = 20
FEATURES = 2000  # buckets that the classifier weighs
TRAINING_DOCUMENTS = 8000  # labelled documents that the classifier is fitted to, at most
SMOOTHING = 1.0
STEPS = 200
SLICE_BYTES = 1 << 20  # text whose n-grams are hashed at once
FACTOR = np.uint32(0x9E3779B1)


def gram_buckets(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's n-grams: text numbers and buckets, sorted by text.

    A-Z count as a-z, and a text has a space before and after it. ``wanted``
    tells which buckets to keep.
    """
    data = b" " + b"\0 ".join(t.lower() + b" " for t in texts)
    codes = np.frombuffer(data, dtype=np.uint8)
    spans = np.array([len(t) + 3 for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), spans)
    owner[np.cumsum(spans) - 1] = -1  # between texts
    rolled, found = codes.astype(np.uint32) + np.uint32(1), []
    for size in range(2, SIZES[-1] + 1):
        rolled = rolled[:-1] * FACTOR + codes[size - 1:]
        if size in SIZES:
            bucket = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
            inside = owner[:len(bucket)] == owner[size - 1:len(codes)]
            if wanted is not None:
                inside &= wanted[bucket]
            found.append((owner[:len(bucket)][inside] << BUCKET_BITS) | bucket[inside])
    both = np.sort(np.concatenate(found))
    both = both[np.diff(both, prepend=-1) > 0]
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """Buckets in ascending order, the weight of each, and the constant of a logistic regression."""

    buckets: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: list[bytes]) -> list[float]:
        """The chance that each text is toxic."""
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        out, begin, held = [], 0, 0
        for end, text in enumerate(texts, 1):
            held += len(text)
            if held >= SLICE_BYTES or end == len(texts):
                number, bucket = gram_buckets(texts[begin:end], table != 0)
                out.append(np.bincount(number, weights=table[bucket], minlength=end - begin))
                begin, held = end, 0
        total = np.concatenate(out) + self.constant if out else np.zeros(0)
        return (1 / (1 + np.exp(-np.clip(total, -500, 500)))).tolist()


def log_count_ratios(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How much likelier an n-gram of a toxic text falls into each bucket than one of another text, as a logarithm."""
    toxic, other = toxic + SMOOTHING, other + SMOOTHING
    return np.log(toxic / toxic.sum()) - np.log(other / other.sum())


def telling_buckets(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` buckets whose ratios are largest beside their chance variation, ascending."""
    held = np.flatnonzero(toxic + other)
    sureness = np.abs(log_count_ratios(toxic, other)) * np.sqrt(toxic + other)
    return np.sort(held[np.argsort(-sureness[held], kind="stable")[:FEATURES]])


def fit_weights(number: np.ndarray, column: np.ndarray, ratios: np.ndarray, toxic: np.ndarray,
                ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the texts' scaled features; both labels weigh alike together."""
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    weights, constant = np.zeros(len(ratios)), 0.0
    first, second = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, STEPS + 1):
        total = np.bincount(number, weights=(weights * ratios)[column], minlength=len(toxic)) + constant
        error = (toxic - 1 / (1 + np.exp(-np.clip(total, -500, 500)))) * share
        slope = np.append(np.bincount(column, weights=error[number], minlength=len(ratios)) * ratios - ridge * weights, error.sum())
        # Adam's step
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.02 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-12)
        weights, constant = weights + move[:-1], constant + move[-1]
    return weights * ratios, float(constant)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 limit: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit a model to ``limit`` labelled documents at most, drawn by a hash of their ids.

    ``labels`` holds ids and 0 or 1; rows with nulls are left out. Without texts
    of both labels the model gives every text the same score. The driver receives
    one pair of counts a bucket and, of each text, its buckets among the features.
    """
    chosen = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # limit rows of two numbers
    sample = stored(_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[toxic, gram_buckets([text])[1]] += 1
        bucket = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (bucket, *held[:, bucket])], names=["bucket", "other", "toxic"])

    counts = sample.mapInArrow(count, "bucket bigint, other bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    toxic, other = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    toxic[counts["bucket"]], other[counts["bucket"]] = counts["toxic"], counts["other"]
    if not toxic.any() or not other.any():
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0)
    features = telling_buckets(toxic, other)
    wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
    wanted[features] = True

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(features, gram_buckets([t], wanted)[1]).astype(np.int32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["columns", "toxic"])

    rows = sample.mapInArrow(choose, "columns binary, toxic int").toPandas().sort_values(["toxic", "columns"])
    each = [np.frombuffer(c, dtype=np.int32) for c in rows["columns"]]
    weights, constant = fit_weights(np.repeat(np.arange(len(each)), [len(e) for e in each]), np.concatenate(each),
                                    log_count_ratios(toxic, other)[features], rows["toxic"].to_numpy())
    return ToxicityModel(features, weights, constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance that the whole text is toxic, from 0 to 1.

    Only the text counts; a null text is an empty one, and that has no n-grams but
    its end's. Repeated or null ids change nothing. Other columns are not read.
    """
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    return _texts(docs, id_col, text_col).select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))
