"""Packing of tokenized documents into sequences of fixed length, by bounded-space best fit.

Only documents longer than a sequence are cut: full pieces fill sequences of
their own, and the rest, put first, is packed like a short document. Each piece
goes into the open sequence with the least free space that still holds it. Open
sequences are found in a bitset keyed by free space. Their number is fixed: when
it is reached, the fullest one closes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import WORD_PATTERN, byte_symbols

# ids: the piece's tokens, 4 bytes each, least significant byte first
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACE = "sequence_id bigint, offset bigint"
OPEN_SEQUENCES = 16384
# Text packed by one task. Sequences that stay part-empty at its end are few beside those that it fills.
TASK_BYTES = 50 << 20
# Tokens handed to Spark at once; bounds a batch's memory whatever the documents' lengths.
BATCH_TOKENS = 1 << 18
BATCH_TEXTS = 500  # texts turned into strings at once


class BestFit:
    """Places pieces one after the other; remembers only the open sequences."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.free = 0  # bit f is set while a sequence with f free tokens is open
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = self.made = 0

    def _take(self, room: int) -> int:
        sequences = self.open[room]
        number = sequences.pop()
        if not sequences:
            self.free &= ~(1 << room)
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fits = self.free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.length, self.made
            self.made += 1
        left = room - size
        if left:
            if self.count == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.open[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.length - room


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tuple[tiktoken.Encoding, list[str]]:
    """The vocabulary file as an encoding that cuts special tokens out first."""
    parsed, to_byte = json.loads(vocabulary), byte_symbols()
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    ranks = {bytes(to_byte[c] for c in s): i for s, i in parsed["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special), list(special)


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """``PIECES`` of every document: its token ids and ``end_id``, cut to ``length``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, about 3 MB
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, special = _encoding(shared.value)
        end = np.array([end_id], dtype="<u4")
        rows, held = [], 0
        for part in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = (encoding.encode(text, allowed_special="all") if any(s in text for s in special)
                         else encoding.encode_ordinary(text))
                ids = np.concatenate((np.array(found, dtype="<u4"), end)).tobytes()
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    size = (total - start) % length or length
                    rows.append((doc, piece, start, size, ids[4 * start:4 * (start + size)]))
                    start, piece, held = start + size, piece + 1, held + size
                    if held >= BATCH_TOKENS:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, PIECES)


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents; one row per piece with its ``ids``, ``sequence_id`` and ``offset``.

    A sequence is the ``ids`` of its pieces, joined in the order of ``offset``.
    Null and empty texts are documents of one token, ``end_id``. Every input row
    is packed, also where ids repeat or are null. Sequence ids are unique, with
    gaps. Tasks pack long pieces first and share nothing, so memory is bounded by
    ``OPEN_SEQUENCES`` and a batch of pieces. Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("binary")))).first()[0] or 0
    tasks = 1 + size // TASK_BYTES

    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins, part = BestFit(length, OPEN_SEQUENCES), TaskContext.get().partitionId()
        for batch in lengths:
            places = [bins.place(size) for size in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([(part << 40) + number for number, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                names=["sequence_id", "offset"])

    # only lengths go to Python; places depend on the rows before, so they are drawn once
    placed = F.arrow_udf(place, PLACE).asNondeterministic()
    pieces = token_pieces(docs, vocabulary, length, end_id, id_col, text_col)
    return (pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids")
            .withColumn("place", placed("length")).select("*", "place.*").drop("place"))
