"""Collocations: phrases whose words occur together far more often than apart, mined in partitions (SON).

A phrase that occurs often enough in all texts occurs often enough, in
proportion, in at least one shard of them. So each shard is mined completely at
a support lowered to its share of the text. A shard that leaves a phrase out
holds it fewer times than its own support; with that bound, the counts of the
other shards tell which locally frequent phrases can still be frequent overall.
These candidates go back to all shards that can hold them and are counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .texts import IS_SPACE, hash_words, mix, window_hashes

SHARD_BYTES = 6 << 20  # text mined at once, on average
SPARE_BITS = 7  # of a hash beyond those that number the bytes; phrases with equal ones only add candidates
BREAKS = b".,;:!?\n\x0b\x0c\r"  # a phrase never reaches across these
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
BETWEEN_WORDS = IS_SPACE | IS_BREAK
TO_SPACE = bytes(32 if BETWEEN_WORDS[b] else b for b in range(256))
LOCAL = "part int, shard int, phrases int, data binary"
COUNTED = "lang string, part int, size int, phrases binary, counts binary"
FOUND = "lang string, phrase string, n bigint"


def pack_counts(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted hashes with counts below 256, byte plane by byte plane, hashes as differences."""
    steps = np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(steps.tobytes() + counts.astype(np.uint8).tobytes(), codec="zstd", asbytes=True)


def unpack_counts(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, size * 9, codec="zstd"), dtype=np.uint8).reshape(9, size)
    return np.cumsum(np.ascontiguousarray(planes[:8].T).view(np.uint64).ravel(), dtype=np.uint64), planes[8]


class ShardPhrases:
    """The words of a shard's texts and the hashes of their phrases."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        data = b"\n".join(texts).lower()  # bytes: only A-Z change
        self.spaced = data.translate(TO_SPACE)
        self.hashes, starts = hash_words(data, BETWEEN_WORDS)
        self.bounds = np.append(starts, len(data))
        codes = np.frombuffer(data, dtype=np.uint8)
        self.piece = np.cumsum(IS_BREAK[codes], dtype=np.int32)[starts]
        self.langs, number = np.unique(np.array(langs, dtype=object), return_inverse=True)
        seeds, _ = hash_words(b"\n".join(b"-" + lang.encode().hex().encode() for lang in self.langs))
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        self.lang = number[owner]
        self.seed = seeds[self.lang]

    def phrases(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every phrase of ``width`` words."""
        count = max(0, len(self.hashes) - width + 1)
        at = np.flatnonzero(self.piece[:count] == self.piece[len(self.hashes) - count:])
        return at, mix(window_hashes(self.hashes, width)[at] ^ self.seed[at] ^ np.uint64(width))

    def written(self, begins: np.ndarray, width: int) -> list[str]:
        """The phrases of ``width`` words that start at the given words."""
        return [b" ".join(self.spaced[a:b].split()).decode() for a, b in zip(
            self.bounds[begins].tolist(), self.bounds[begins + width].tolist())]


def frequent_phrases(docs: DataFrame, longest: int = 3, support: int = 10, lang_col: str = "lang",
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``longest`` words that occurs ``support`` times or more.

    A row without phrase holds the language's number of words. The id only helps
    to spread equal texts over shards.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("place"))
    size = F.octet_length("text") + 1
    total = rows.agg(F.sum(size)).first()[0] or 1
    shards = math.ceil(total / SHARD_BYTES)
    bits = min(64, max(32, total.bit_length() + SPARE_BITS))
    rows = rows.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int")).drop("place")

    def local_support(held: int) -> int:
        return max(1, -(-support * held // total))

    # Only shards with more than 1 / support of the text leave phrases out, so they are fewer than support.
    large = {r["shard"]: local_support(r["held"]) for r in rows.groupBy("shard").agg(F.sum(size).alias("held")).where(
        F.col("held") * support > total).collect()}
    unseen = sum(large.values()) - len(large)
    widths = range(1, longest + 1)
    borders = np.array([(part << bits) // shards for part in range(shards)] + [(1 << bits) - 1], dtype=np.uint64)  # of the hashes' parts
    borders[-1] += np.uint64(bits < 64)

    def mine(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        own = ShardPhrases(table.column("lang").to_pylist(), texts)
        least = local_support(sum(len(t) + 1 for t in texts))
        hashes = np.sort(np.concatenate([own.phrases(w)[1] for w in widths]) >> np.uint64(64 - bits))
        first = np.flatnonzero(np.diff(hashes, prepend=np.uint64(1 << 63)) != 0)
        counts = np.diff(np.append(first, len(hashes)))
        hashes, counts = hashes[first][counts >= least], counts[counts >= least]
        # what a shard adds beyond its part of the bound; more than the support makes no difference
        counts = np.minimum(counts - least + 1, min(support, 255))
        cuts = np.searchsorted(hashes, borders)
        shard = table.column("shard")[0].as_py()
        return _table(LOCAL, [(g, shard, b - a, pack_counts(hashes[a:b], counts[a:b])) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])

    def choose(table: pa.Table) -> pa.Table:
        own = [unpack_counts(*row) for row in zip(table.column("data").to_pylist(), table.column("phrases").to_pylist())]
        hashes, counts = map(np.concatenate, zip(*own))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.diff(hashes, prepend=np.uint64(1 << 63)) != 0)
        candidates = hashes[first][np.add.reduceat(counts, first, dtype=np.int64) + unseen >= min(support, 255)]
        reported = [(shard, held[_is_in(held, candidates)]) for shard, (held, _) in zip(table.column("shard").to_pylist(), own)
                    if shard not in large]
        return _table(LOCAL, [(0, shard, len(some), pack_counts(some, np.zeros(len(some))))
                       for shard, some in [*reported, *((shard, candidates) for shard in large)] if len(some)])

    def count(texts: pa.Table, candidates: pa.Table) -> pa.Table:
        own = ShardPhrases(texts.column("lang").to_pylist(), texts.column("text").to_pylist())
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *[unpack_counts(*row)[0] for row in zip(
            candidates.column("data").to_pylist(), candidates.column("phrases").to_pylist())]]))
        out = [(lang, -1, 0, b"", np.array([n]).tobytes()) for lang, n in zip(own.langs, np.bincount(own.lang, minlength=len(own.langs)))]
        keys, phrases, numbers = [], [], []
        for width in widths:
            at, hashes = own.phrases(width)
            short = hashes >> np.uint64(64 - bits)
            some = _is_in(short, wanted)
            _, first, found = np.unique(hashes[some], return_index=True, return_counts=True)
            begins = at[some][first]
            keys.append(own.lang[begins] * shards + np.searchsorted(borders, short[some][first], side="right") - 1)
            phrases += own.written(begins, width)
            numbers.append(found)
        key, numbers = np.concatenate(keys), np.concatenate(numbers)
        # phrases of one language and part travel together in order, which packs them best
        order = sorted(range(len(phrases)), key=lambda i: (key[i], phrases[i]))
        cuts = np.flatnonzero(np.diff(key[order], prepend=-1, append=-1)) if order else np.zeros(0, np.int64)
        for a, b in zip(cuts, cuts[1:]):
            lines = "\n".join([phrases[i] for i in order[a:b]]).encode()
            lang, part = divmod(int(key[order[a]]), shards)
            out.append((own.langs[lang], part, len(lines), pa.compress(lines, codec="zstd", asbytes=True), numbers[order[a:b]].tobytes()))
        return _table(COUNTED, out)

    def add_up(table: pa.Table) -> pa.Table:
        held: Counter[str | None] = Counter()
        for size, lines, counts in zip(*[table.column(c).to_pylist() for c in ("size", "phrases", "counts")]):
            phrases = pa.decompress(lines, size, codec="zstd", asbytes=True).decode().split("\n") if size else [None]
            for phrase, n in zip(phrases, np.frombuffer(counts, dtype=np.int64).tolist()):
                held[phrase] += n
        lang = table.column("lang")[0].as_py()
        return _table(FOUND, [(lang, phrase, n) for phrase, n in held.items() if phrase is None or n >= support])

    grouped = rows.groupBy("shard")
    candidates = grouped.applyInArrow(mine, LOCAL).groupBy("part").applyInArrow(choose, LOCAL)
    counted = grouped.cogroup(candidates.groupBy("shard")).applyInArrow(count, COUNTED)
    return counted.groupBy("lang", "part").applyInArrow(add_up, FOUND)


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, inside_percent: int = 50, top: int | None = None,
                 lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Phrases of 2 to ``longest`` words by how closely they hold together: ``lang, rank, phrase, a, l, r, n, score``.

    Counts are per language; a null one counts as ``und``. A phrase that occurs
    ``a`` times is cut in two where that lowers its score most; the parts occur
    ``l`` and ``r`` times and the score is a * a / (l * r) in whole millionths.
    A phrase is left out if a longer one holds it at least ``inside_percent`` percent
    of the times. ``n`` is the language's number of words. With ``top``, each
    language keeps its first ``top`` phrases. A-Z count as a-z. Null and empty
    texts hold no words, repeated rows count again, and no words give no rows.
    """
    found = stored(frequent_phrases(docs, longest, support, lang_col, id_col, text_col), "phrases")
    counts = found.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), part(1, k).alias("left"), part(k + 1, F.size("words") - k).alias("right")))
    cut = candidates.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, size in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(size)), ["lang", side])
    # whole numbers of up to 38 digits
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    scored = cut.withColumn("over", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn(
        "under", left * right).withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    # every shorter phrase in a longer one, single words aside
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: part(first, size))))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("cut.a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = found.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


KINDS = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64()}


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.Table.from_arrays([pa.array(c, KINDS[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
