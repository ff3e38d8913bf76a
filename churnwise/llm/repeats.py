"""Removal of passages that earlier documents already hold.

Every window of a fixed number of words gets a Rabin-Karp hash. Tasks reduce
their own windows first and send the rest, compressed, to the task that counts
their hash range. A window is repeated when a document with a smaller id starts
the same window; overlapping repeated windows merge into maximal intervals, and
the words in them are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import hash_words, window_hashes

CHUNK_BYTES = 10 << 20  # text whose windows are reduced at once in a task
GROUP_BYTES = 8 << 20  # text whose windows meet in one counting task, on average
MIN_GROUPS = 64
UNNAMED = 1 << 62  # rows without an id get numbers from here on
PACKED = "part int, docs int, windows int, data binary"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>, kept_text string"


def pack(part: int, ids: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> tuple:
    """A row for ``PACKED``: windows given by document id, word position and hash.

    Numbers are stored byte plane by byte plane, hashes and ids as differences,
    so that the planes compress.
    """
    docs, at = np.unique(ids, return_inverse=True)
    arrays = [np.diff(docs, prepend=0).astype(np.int64), at.astype(np.uint32), place.astype(np.uint32),
              np.diff(hashes, prepend=np.uint64(0))]
    planes = b"".join(a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return part, len(docs), len(ids), pa.compress(planes, codec="zstd", asbytes=True)


def unpack(docs: int, windows: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, positions and hashes that ``pack`` was given."""
    kinds = [(np.int64, docs), (np.uint32, windows), (np.uint32, windows), (np.uint64, windows)]
    total = sum(np.dtype(k).itemsize * n for k, n in kinds)
    planes, offset, arrays = np.frombuffer(pa.decompress(data, total, codec="zstd"), dtype=np.uint8), 0, []
    for kind, count in kinds:
        size = np.dtype(kind).itemsize * count
        arrays.append(np.ascontiguousarray(planes[offset:offset + size].reshape(-1, count).T).view(kind).ravel())
        offset += size
    return np.cumsum(arrays[0])[arrays[1]], arrays[2], np.cumsum(arrays[3], dtype=np.uint64)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], [], []]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["part", "docs", "windows", "data"])


def _group_number(ids: np.ndarray, groups: int) -> np.ndarray:
    return (ids ^ (ids >> 7) ^ (ids >> 17)) % groups


def _group_column(doc_id: Column, groups: int) -> Column:
    """The same number as ``_group_number``."""
    mixed = doc_id.bitwiseXOR(F.shiftright(doc_id, 7)).bitwiseXOR(F.shiftright(doc_id, 17))
    return F.pmod(mixed, F.lit(groups)).cast("int")


def _repeated(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows, sorted by hash, also start in a document with a smaller id."""
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    least = np.minimum.reduceat(ids, first)
    return ids != np.repeat(least, np.diff(np.append(first, len(ids))))


def _by_group(ids: np.ndarray, place: np.ndarray, hashes: np.ndarray, groups: int) -> list[tuple]:
    """Removals for the document groups, as rows with parts -1, -2, ..."""
    group = _group_number(ids, groups)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return [pack(-1 - int(group[o[0]]), ids[o], place[o], hashes[o]) for o in np.split(order, cuts) if len(o)]


def _reduce_chunk(ids: list[int], texts: list[bytes], width: int, groups: int) -> Iterator[pa.RecordBatch]:
    words, starts = hash_words(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    count = max(0, len(words) - width + 1)
    at = np.flatnonzero(owner[:count] == owner[len(words) - count:])
    if not len(at):
        return
    hashes = window_hashes(words, width)[at]
    order = np.argsort(hashes)
    hashes, at = hashes[order], at[order]
    owner = owner[at]
    doc, place = np.array(ids, dtype=np.int64)[owner], at - bounds[owner]
    again = _repeated(doc, hashes)
    if again.any():
        yield _table(_by_group(doc[again], place[again], hashes[again], groups))
    doc, place, hashes = doc[~again], place[~again], hashes[~again]
    # sorted hashes fall into their ranges one after the other
    cuts = np.searchsorted(hashes >> np.uint64(32), [(g << 32) // groups for g in range(groups + 1)])
    for group, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if high > low:
            yield _table([pack(group, doc[low:high], place[low:high], hashes[low:high])])


def drop_repeated_passages(docs: DataFrame, width: int = 13, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``width`` words that a smaller id also starts.

    Returns per document ``doc_id, n_words, n_removed, removed, kept_text``:
    ``removed`` lists the maximal intervals of word positions (end exclusive),
    ``kept_text`` the other words joined by one space. Windows are judged on the
    input. Null and empty texts, and texts shorter than a window, lose nothing.
    Rows with one id don't take from each other, and each loses only words of its
    own. Rows without an id come after all others, in the order of their texts'
    hashes. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    unnamed = F.lit(UNNAMED) + F.pmod(F.xxhash64(text), F.lit(UNNAMED))
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "place", F.coalesce("doc_id", unnamed.cast("bigint")))
    rows = named.select("place", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(MIN_GROUPS, math.ceil(size / GROUP_BYTES))

    def reduce_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc)
                texts.append(text)
                held += len(text)
                if held >= CHUNK_BYTES:
                    yield from _reduce_chunk(ids, texts, width, groups)
                    ids, texts, held = [], [], 0
        if ids:
            yield from _reduce_chunk(ids, texts, width, groups)

    def count_windows(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:  # removals already known
            return table
        packed = zip(*[table.column(n).to_pylist() for n in ("docs", "windows", "data")])
        ids, place, hashes = map(np.concatenate, zip(*[unpack(*row) for row in packed]))
        order = np.argsort(hashes)
        again = order[_repeated(ids[order], hashes[order])]
        return pa.Table.from_batches([_table(_by_group(ids[again], place[again], hashes[again], groups))])

    def remove(texts: pa.Table, removals: pa.Table) -> pa.Table:
        covered: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if removals.num_rows:
            packed = zip(*[removals.column(n).to_pylist() for n in ("docs", "windows", "data")])
            ids, place, hashes = map(np.concatenate, zip(*[unpack(*row) for row in packed]))
            order = np.argsort(ids, kind="stable")
            ids, place, hashes = ids[order], place[order], hashes[order]
            cuts = np.flatnonzero(np.diff(ids)) + 1
            covered = {int(i): found for i, *found in zip(ids[np.concatenate(([0], cuts))], np.split(place, cuts), np.split(hashes, cuts))}
        out = []
        for number, doc, text in zip(*[texts.column(n).to_pylist() for n in ("place", "doc_id", "text")]):
            words, spans, gone = text.split(), [], 0
            if number in covered:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                # another row with this id may hold other words at a place
                own = window_hashes(hash_words(text)[0], width)
                begins, hashes = covered[number]
                inside = begins < len(own)
                begins, hashes = begins[inside], hashes[inside]
                begins = np.unique(begins[own[begins] == hashes])
                change[begins] += 1
                change[begins + width] -= 1
                drop = np.cumsum(change)[:-1] > 0
                edge = np.flatnonzero(np.diff(drop, prepend=False, append=False))
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])]
                gone = int(drop.sum())
                kept = list(compress(words, (~drop).tolist()))
            else:
                kept = words
            out.append((doc, len(words), gone, spans, b" ".join(kept).decode("utf-8")))
        columns = list(zip(*out)) or [[]] * 5
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), span, pa.string()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                    names=["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    counted = rows.mapInArrow(reduce_windows, PACKED).groupBy("part").applyInArrow(count_windows, PACKED)
    removals = counted.select((-1 - F.col("part")).alias("part"), "docs", "windows", "data")
    grouped = named.withColumn("part", _group_column(F.col("place"), groups)).groupBy("part")
    return grouped.cogroup(removals.groupBy("part")).applyInArrow(remove, RESULT)
