"""Spelling variants: words one edit apart, found by composing finite automata.

The vocabulary is a minimised acceptor: words with the same rest share states.
Composed with a transducer that makes one edit and with the acceptor again, it
accepts exactly the pairs of words that are one inserted, deleted or replaced
letter apart. Before its edit a pair runs through one state, so words that share
their beginning are composed from that initial state on, apart from all others;
where the edit comes early the words share their end and are read backwards.
A variant's standard form is its near word that is much more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 200_000  # distinct words that a task counts before it hands them on
BATCH_TEXTS = 500
# Letters of a group of words that one acceptor is built from; larger groups are divided further.
GROUP_LETTERS = 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every run of letters in all texts; A-Z count as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for part in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            for text in part.column(0).to_pylist():
                held.update(LETTERS.findall(text.lower().decode()))  # bytes: only A-Z change
            if len(held) >= HELD_WORDS:
                yield counted()
                held.clear()
        yield counted()

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest deterministic automaton of some sorted, distinct words.

    Every arc carries the number of words that come before those behind it, so the
    arcs of a path add up to the word's place.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        self.known: dict[tuple, int] = {}
        path, last = [(False, {})], ""  # states of the last word that may still get arcs
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            self._close(path, last, same)
            path += [(False, {}) for _ in word[same:]]
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[tuple[bool, dict]], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1][word[len(path) - 1]] = state

    def _state(self, final: bool, targets: dict[str, int]) -> int:
        key = (final, *targets.items())
        if key not in self.known:
            self.known[key] = len(self.final)
            arcs, before = {}, int(final)
            for letter, target in targets.items():
                arcs[letter] = (target, before)
                before += self.sizes[target]
            self.final.append(final)
            self.arcs.append(arcs)
            self.sizes.append(before)
        return self.known[key]


def near_places(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs one edit apart among sorted, distinct words, each pair once.

    Of an insertion's possible positions the last one counts: the shorter word
    does not go on with the inserted letter.
    """
    machine = Acceptor(words)
    final, arcs = machine.final, machine.arcs
    before = [(machine.start, 0)]
    while before:
        state, place = before.pop()
        out = [(letter, target, place + skipped) for letter, (target, skipped) in arcs[state].items()]
        # after the edit both words go on alike: (state, place) of either, and a letter that may not follow
        edited = [(state, place, target, at, letter) for letter, target, at in out]
        edited += [(t1, p1, t2, p2, None) for i, (_, t1, p1) in enumerate(out) for _, t2, p2 in out[:i]]
        while edited:
            one, first, two, second, barred = edited.pop()
            if final[one] and final[two]:
                yield first, second
            for letter, (target, skipped) in arcs[one].items():
                if letter != barred and letter in arcs[two]:
                    other, passed = arcs[two][letter]
                    edited.append((target, first + skipped, other, second + passed, None))
        before += [(target, at) for _, target, at in out]


def _divided(groups: DataFrame) -> DataFrame:
    """Each group in parts with one more half of the letters in common, its first or its last.

    A group holds words of ``size`` or ``size`` + 1 letters that share their first
    ``head`` and last ``tail`` letters. An edit leaves one half of the others as it is.
    """
    free = F.col("size") - F.col("head") - F.col("tail")
    halves = F.array(
        F.struct((F.col("head") + F.floor(free / 2).cast("int")).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), (F.col("tail") + free - F.floor(free / 2).cast("int")).alias("tail")))
    return groups.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*").withColumn(
        "shared", F.concat_ws(" ", "size", "head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)")))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words one edit apart, in both directions."""
    length = F.length("word")
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    groups, ready = stored(_divided(sizes), "shared-letters"), None
    free = F.col("size") - F.col("head") - F.col("tail")
    while True:
        # with one letter left a group is no larger than the alphabet allows
        large = stored(groups.where(free > 1).groupBy("shared").agg(F.sum(free + 1).alias("letters")).where(
            F.col("letters") > GROUP_LETTERS).select("shared"), "large-groups")
        small = groups.join(large, "shared", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            break
        groups = stored(_divided(groups.join(large, "shared", "left_semi")), "shared-letters")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]))
        found = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = list(group)
            if len(members) == 1:
                continue
            _, _, _, size, head, tail = members[0]
            # the free letters, backwards where the words share their end only
            step = -1 if tail and not head else 1
            own = sorted((word[head:len(word) - tail][::step], word, n) for _, word, n, *_ in members)
            for i, j in near_places([core for core, _, _ in own]):
                (_, one, one_n), (_, two, two_n) = own[i], own[j]
                if min(len(one), len(two)) == size:  # two longer words meet in the group of their own size
                    found += [(one, two, two_n), (two, one, one_n)]
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    columns = ready.select("shared", "word", "n", "size", "head", "tail")
    return columns.repartition("shared").sortWithinPartitions("shared").mapInArrow(
        pairs, "word string, near string, near_n bigint").distinct()


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 3, (pa.string(), pa.string(), pa.int64()))],
                                      names=["word", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word that has one.

    Every step doubles the way that a word has gone, and forms grow in frequency,
    so there are few steps and no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2,
                      text_col: str = "text") -> DataFrame:
    """Every word with its standard form: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z counting as a-z, of at least
    ``least_letters`` letters that occur ``least_count`` times or more. ``n_near``
    counts the words one edit away. The most frequent of them, the first in order
    among equals, is the word's ``form`` if it occurs at least ``ratio`` times as
    often; else the form is null. ``root`` is where forms lead in the end. Null and
    empty texts hold no words; repeated rows count again; other columns are not read.
    """
    counts = word_counts(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(counts, "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits: Column = -F.col("best.less") >= F.col("n") * ratio
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
