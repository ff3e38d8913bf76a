"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad. What a line and its neighbours look like speaks for
one or the other, and so does the label of the line before. Forward and backward
sums give each line's chance of being good, and a document's score is the mean of
these, weighted by the lines' lengths. The field is fitted to documents with a
known quality, whose lines all count as good or all as bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 6000  # labelled documents that the field is fitted to, at most
STEPS = 300
SLICE_BYTES = 2 << 20  # text whose lines are measured at once

# Kinds of bytes: capital, small, digit, white space, usual marks, other marks, above ASCII.
KINDS = np.full(256, 5, dtype=np.int64)
KINDS[65:91], KINDS[97:123], KINDS[48:58], KINDS[128:] = 0, 1, 2, 6
KINDS[[9, 10, 11, 12, 13, 32]] = 3
KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 4
MEASURES = 12


def line_measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line of every text, the lines' lengths, and the number of lines per text."""
    data = b"\n".join(texts)
    lines = data.split(b"\n")
    codes = np.frombuffer(data, dtype=np.uint8)
    line = np.zeros(len(codes), dtype=np.int64)
    np.cumsum(codes[:-1] == 10, out=line[1:])
    counts = np.bincount(line * 7 + KINDS[codes], minlength=7 * len(lines)).reshape(-1, 7)[:len(lines)].astype(np.float64)
    counts[:-1, 3] -= 1  # the line break itself
    sizes = np.array([len(x) for x in lines], dtype=np.float64)
    shares = counts / np.maximum(sizes, 1)[:, None]
    words = [x.split() for x in lines]
    total = np.array([len(w) for w in words], dtype=np.float64)
    distinct = np.array([len(set(w)) for w in words], dtype=np.float64)
    same = np.array([0.0, *[a == b for a, b in zip(lines, lines[1:])]])
    measures = np.column_stack([
        shares, np.log1p(sizes), np.log1p(total), distinct / np.maximum(total, 1),
        np.minimum(sizes / np.maximum(total, 1), 40), same])
    return measures, sizes, np.array([t.count(b"\n") + 1 for t in texts])


def with_neighbours(measures: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each line's measures beside those of the lines before and after it in its text (its own at the ends)."""
    ends = np.cumsum(per_text)
    before, after = np.arange(len(measures)) - 1, np.arange(len(measures)) + 1
    before[ends - per_text] += 1
    after[ends - 1] -= 1
    return np.hstack([measures, measures[before], measures[after]])


def sums(evidence: np.ndarray, change: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward log sums of every line for the labels bad and good, and the lines' own weights.

    ``evidence`` is the log odds of good by the line itself, ``change[a, b]`` the
    log weight of label ``b`` after ``a``. All texts advance by one line at a time.
    """
    order = np.argsort(-per_text, kind="stable")
    begin, size = (np.cumsum(per_text) - per_text)[order], per_text[order]
    active = np.searchsorted(-size, -np.arange(size[0]), side="left")
    own = np.column_stack([np.zeros(len(evidence)), evidence])
    forward, backward = own.copy(), np.zeros_like(own)
    for step, count in enumerate(active[1:], 1):
        here = begin[:count] + step
        forward[here] += np.logaddexp(forward[here - 1, :1] + change[0], forward[here - 1, 1:] + change[1])
    for step in range(len(active) - 1, 0, -1):
        here = begin[:active[step]] + step
        behind = own[here] + backward[here]
        backward[here - 1] = np.logaddexp(behind[:, :1] + change[:, 0], behind[:, 1:] + change[:, 1])
    return forward, backward, own


def chance_good(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward + backward
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))


@dataclass
class LineField:
    """A fitted field: scaling of the measures, their weights, and the weights of adjacent labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def scores(self, texts: list[bytes]) -> list[float]:
        """The share of good lines of each text, by length; an empty text is one empty line."""
        measures, sizes, per_text = line_measures(texts)
        scaled = (with_neighbours(measures, per_text) - self.mean) / self.scale
        forward, backward, _ = sums(scaled @ self.weights[1:] + self.weights[0], self.change, per_text)
        good = chance_good(forward, backward)
        begins = np.cumsum(per_text) - per_text
        weight = np.maximum(sizes, 1)
        return (np.add.reduceat(good * weight, begins) / np.add.reduceat(weight, begins)).clip(0, 1).tolist()


def fit_field(measures: np.ndarray, per_text: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> LineField:
    """Maximize the likelihood of the texts' labels, with every text counting alike and both labels as often."""
    inputs = with_neighbours(measures, per_text)
    mean, scale = inputs.mean(0), inputs.std(0) + 1e-6
    inputs = np.column_stack([np.ones(len(inputs)), (inputs - mean) / scale])
    # every text counts alike, or long texts would decide alone
    weight = np.repeat(1 / per_text, per_text)
    label = np.repeat(good.astype(np.int64), per_text)
    follows = np.ones(len(label), dtype=bool)
    follows[np.cumsum(per_text) - per_text] = False
    after = np.flatnonzero(follows)
    wanted = np.diag(np.bincount(label[after], weights=weight[after], minlength=2))
    weights, change = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    first, second = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, STEPS + 1):
        forward, backward, own = sums(inputs @ weights, change, per_text)
        total = np.logaddexp(*(forward + backward)[after].T)
        pairs = np.exp(forward[after - 1][:, :, None] + change + (own + backward)[after][:, None, :] - total[:, None, None])
        slope = np.concatenate([inputs.T @ ((label - chance_good(forward, backward)) * weight),
                                (wanted - np.tensordot(weight[after], pairs, 1)).ravel()]) / len(per_text)
        slope -= ridge * np.concatenate([[0], weights[1:], change.ravel()])
        # Adam's step
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return LineField(mean, scale, weights, change)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                limit: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> LineField:
    """Fit a field to ``limit`` labelled documents at most, drawn by a hash of their ids.

    ``labels`` holds ids and 0 or 1; rows with nulls are left out. Without any
    labelled document the field takes every line for good or bad alike.
    """
    chosen = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("good")).where(
        F.col("doc_id").isNotNull() & F.col("good").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_measures([t])[0].astype(np.float32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["measures", "good"])

    # limit rows of a few numbers a line
    rows = _texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("text", "good").mapInArrow(
        measure, "measures binary, good int").toPandas()
    if rows.empty:
        return LineField(np.zeros(3 * MEASURES), np.ones(3 * MEASURES), np.zeros(3 * MEASURES + 1), np.zeros((2, 2)))
    rows = rows.sort_values(["good", "measures"])  # one order whatever the partitions
    each = [np.frombuffer(m, dtype=np.float32).reshape(-1, MEASURES) for m in rows["measures"]]
    return fit_field(np.vstack(each).astype(np.float64), np.array([len(m) for m in each]), rows["good"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the share of good lines, from 0 to 1.

    Only the text counts. A null text is an empty one, and that is one empty line;
    repeated or null ids change nothing. Other columns are not read.
    """
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores_in_slices(field, texts.tolist()), dtype="float64")

    return _texts(docs, id_col, text_col).select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))


def scores_in_slices(field: LineField, texts: list[bytes]) -> list[float]:
    found, begin, held = [], 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= SLICE_BYTES or end == len(texts):
            found += field.scores(texts[begin:end])
            begin, held = end, 0
    return found


def keep_good(docs: DataFrame, field: LineField, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(scores_in_slices(field, texts.tolist()), dtype="float64") >= least

    return docs.where(F.pandas_udf(good, "boolean")(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")))
