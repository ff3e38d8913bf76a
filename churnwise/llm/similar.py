"""Near duplicates by fast similarity sketching, banding and exact comparison.

A document is the set of its distinct word shingles. Its sketch has a fixed
number of places. In each round every shingle is thrown into one place with a
random value, and a place keeps the smallest (round, value). As soon as all
places are filled the sketch is done; later rounds throw all shingles at one
place each, so that no place stays empty. Two sketches agree in a place with the
probability of the sets' Jaccard similarity, and the share of equal places is
concentrated like that of independent samples. Documents that agree in all
places of a band meet in a bucket, and links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import components
from .texts import hash_words, mix, window_hashes

PLACES = 128
BAND_PLACES = 4  # 32 bands: two documents of similarity 0.8 share no bucket once in 10**7 times
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ROUND_SEEDS = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
SKETCH = "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"
# Documents of a group that are compared with each other in one task.
BLOCK_ROWS = 1024


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct shingles of a text, sorted; A-Z count as a-z."""
    hashes, _ = hash_words(text.translate(LOWER))
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest (round, value) in each of the ``PLACES`` places of a non-empty set."""
    places = np.full(PLACES, np.iinfo(np.uint64).max)
    done = 0
    while done < 2 * PLACES:
        # small sets need many rounds, so several are thrown at once; this never changes a filled place
        rounds = np.arange(done, min(2 * PLACES, done + max(1, 1000 // len(shingles))))
        thrown = mix(shingles[None, :] ^ ROUND_SEEDS[rounds, None])
        free = rounds < PLACES
        place = np.where(free[:, None], thrown % np.uint64(PLACES), (rounds % PLACES)[:, None].astype(np.uint64))
        value = (rounds[:, None].astype(np.uint64) << np.uint64(55)) | (thrown >> np.uint64(9))
        np.minimum.at(places, place.ravel().astype(np.int64), value.ravel())
        done = int(rounds[-1]) + 1
        if places.max() >> np.uint64(55) < 2 * PLACES:
            break
    return places


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``SKETCH`` for documents ``doc_id, text`` (bytes); the last two columns are null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(PLACES // BAND_PLACES, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = shingle_set(text, words)
                if not len(shingles):
                    rows.append((doc, 0, None, None))
                    continue
                bands = window_hashes(mix(sketch(shingles)), BAND_PLACES)[::BAND_PLACES] ^ seeds
                same = np.array([len(shingles), mix(shingles).sum(), mix(shingles ^ seeds[0]).sum()], np.uint64)
                rows.append((doc, len(shingles), same.tobytes(), bands.view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "n_shingles", "same", "bands"]) if rows else batch
    return docs.mapInArrow(run, SKETCH)


def _links_in_group(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that connect the similar documents of a group, none of them between connected ones.

    The centre is compared with all others first. Documents that stay apart are
    then compared with all.
    """
    table = table.sort_by([("centre", "descending"), ("doc_id", "ascending")])
    ids = table.column("doc_id").to_pylist()
    sets = [shingle_set(t, words) for t in table.column("text").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    order, begins = np.argsort(number, kind="stable"), np.concatenate(([0], np.cumsum(sizes)))
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    cuts = np.searchsorted(number[order], np.arange(len(shingles) + 1))
    part, links = np.arange(len(sets)), []
    for row in range(len(sets)):
        if row and part[row] == part[0]:
            continue
        shared = np.bincount(np.concatenate([holders[cuts[n]:cuts[n + 1]] for n in number[begins[row]:begins[row + 1]]]),
                             minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes[row] + sizes - shared))
        reached, first = np.unique(part[near], return_index=True)
        links += [(ids[row], ids[near[i]]) for other, i in zip(reached, first) if other != part[row]]
        part[np.isin(part, reached)] = min(reached.min(), part[row])
    a, b = zip(*links) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed_links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents which share a ``bucket``.

    A bucket belongs to its centre, the member that meets most others in all its
    buckets, and a centre's buckets form one group. Groups of more than
    ``BLOCK_ROWS`` documents are compared in pairs of blocks, each with the centre.
    """
    top = members.groupBy("bucket").agg(F.max(F.struct("met", -F.col("doc_id"))).alias("top"))
    rows = stored(members.join(top, "bucket").select((-F.col("top.col2")).alias("group"), "doc_id").distinct(), "groups")
    sizes = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    numbers = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    own, centre = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("doc_id") == F.col("group")
    with_own = F.transform(numbers, lambda n: F.struct(F.least(own, n).alias("low"), F.greatest(own, n).alias("high")))
    every = F.flatten(F.transform(numbers, lambda i: F.transform(
        F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("low"), j.alias("high")))))
    placed = rows.join(sizes, "group").select("group", "doc_id", centre.alias("centre"),
                                              F.explode(F.when(centre, every).otherwise(with_own)).alias("cell"))
    # a merge join at every size: the group rows grow with the input, so they are never copied to all tasks
    return stored(placed.join(texts.hint("merge"), "doc_id").groupBy("group", "cell").applyInArrow(
        lambda table: _links_in_group(table.select(["doc_id", "centre", "text"]), words, percent), "a bigint, b bigint"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``words``-word shingles (of the whole
    text if it has fewer words) have a Jaccard similarity of ``percent`` / 100 or
    more. ``component_id`` is the smallest id that links reach; that document is
    the one kept. Documents with equal sets count as one. All pairs that share a
    bucket are compared on their full sets unless others connect them. Null, empty
    and blank texts are linked with nothing. Rows without an id are left out; rows
    that repeat an id are one document, linked through each of its texts and
    reported with its largest set. Other columns are not read.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    drawn = stored(sketches(texts, words), "sketches")
    sets = drawn.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("node"))
    nodes = drawn.where("n_shingles > 0").join(sets.select(F.col("node").alias("doc_id"), F.col("same").alias("same_")),
                                              "doc_id").where("same = same_")
    entries = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(entries.join(shared, "bucket"), "buckets")
    rank = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    members = stored(members.join(rank, "doc_id"), "members")

    found = components(confirmed_links(members, texts, words, percent))

    label = sets.join(found, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    rows = drawn.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "same")).alias("own"))
    return rows.join(label, F.col("own.same") == F.col("same"), "left").select(
        "doc_id", F.col("own.n_shingles").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"))
