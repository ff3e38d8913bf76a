"""Byte-pair encoding by a deterministic automaton compiled from the merges.

The automaton reads tokens and accepts exactly the token sequences that the
merges produce. It starts with one state that every byte leads back to. Each
merge ``(left, right)``, in order of priority, adds one gadget: the state behind
``left`` is copied without its arc ``right``, and wherever an arc ``left`` could
be followed by ``right``, an arc labelled with the new token leads to the state
behind ``right``. All arcs with one label lead to one state, so a token names its
state. A copy shares all arcs with its original but one; the table therefore
stores per token what it was copied from and when, and per merge the arc that it
removed. Encoding a word follows arcs: the longest vocabulary entry first, with a
step back where no arc leads on. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for text of ASCII characters only, which is most of it.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
# A space that may belong to a longer run of white space, where cutting at it would change words.
OPEN_SPACE = re.compile(r" (?:\s|\Z)")
CACHE_ENTRIES = 1_000_000  # in each of an automaton's caches


def byte_symbols() -> dict[str, int]:
    """Printable character -> byte, as byte-level vocabulary files write bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of a byte-level BPE vocabulary file's merges."""

    def __init__(self, merges: list[tuple[int, int, int]], labels: dict[int, bytes],
                 special: dict[str, int]):
        self.labels = labels
        self.special = special
        self.arcs: dict[bytes, int] = {}
        self.born = {token: -1 for token, label in labels.items() if len(label) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        for token in self.born:
            self.arcs[labels[token]] = token
        for step, (left, right, token) in enumerate(merges):
            # a merge whose parts can never meet makes no token
            if left in self.born and right in self.born and self.arc(left, right, step):
                self.removed[left, right] = step
                self.parts[token] = (left, right)
                self.born[token] = step
                self.arcs[labels[token]] = token
        # longest arc by the first three bytes of its label
        self.reaches: dict[bytes, int] = {}
        for label in self.arcs:
            self.reaches[label[:3]] = max(len(label), self.reaches.get(label[:3], 0))
        self.splitter = regex.compile(WORD_PATTERN)
        self.ascii_splitter = re.compile(ASCII_PATTERN, re.ASCII)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    @classmethod
    def from_json(cls, vocabulary: str) -> TokenAutomaton:
        """From the text of a ``tokenizers`` JSON file."""
        parsed = json.loads(vocabulary)
        ids, to_byte = parsed["model"]["vocab"], byte_symbols()
        labels = {token: bytes(to_byte[c] for c in symbol) for symbol, token in ids.items()
                  if all(c in to_byte for c in symbol)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        return cls(merges, labels | {t: s.encode() for s, t in special.items()}, special)

    def arc(self, state: int, label: int, before: int) -> bool:
        """Whether ``label`` leaves the state of token ``state`` once the merges up to ``before`` are in."""
        while True:
            if self.removed.get((state, label), before) < before:
                return False
            made, added = self.born[state], self.born[label]
            if made < 0 and added < 0:
                return True
            if added >= made:  # the arc was added beside that of its left part
                label, before = self.parts[label][0], added + 1
            else:  # the state was copied from that of its right part
                state, before = self.parts[state][1], made

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word, by following arcs from the start state."""
        arcs, follows, reaches = self.arcs, self.follows, self.reaches
        size, begin, last = len(word), 0, None
        path: list[int] = []
        begins: list[int] = []
        dead: set[int] = set()
        reach = size
        while begin < size:
            end = min(reach, begin + reaches.get(word[begin:begin + 3], 2))
            while end > begin:
                token = arcs.get(word[begin:end])
                if token is not None and end not in dead:
                    if last is None:
                        break
                    pair = (last, token)
                    allowed = follows.get(pair)
                    if allowed is None:
                        allowed = follows[pair] = self.arc(last, token, len(self.born))
                    if allowed:
                        break
                end -= 1
            if end > begin:
                path.append(token)
                begins.append(begin)
                begin, last, reach = end, token, size
            else:  # every prefix has one path, so a place that leads nowhere is left for good
                dead.add(begin)
                reach = begin - 1
                path.pop()
                begin = begins.pop()
                last = path[-1] if path else None
        return path

    def _piece(self, piece: str) -> bytes:
        """Packed ids of text that starts and ends between words."""
        known, packed = self.words, []
        for word in (self.ascii_splitter if piece.isascii() else self.splitter).findall(piece):
            ids = known.get(word)
            if ids is None:
                ids = struct.pack(f"<{len(path)}I", *path) if (path := self.encode_word(word.encode())) else b""
                if len(word) <= 64:
                    known[word] = ids
            packed.append(ids)
        for cache in (self.words, self.pieces, self.follows):
            if len(cache) >= CACHE_ENTRIES:
                cache.clear()
        ids = b"".join(packed)
        if len(piece) <= 64:
            self.pieces[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        if OPEN_SPACE.search(text):
            pieces = self.splitter.findall(text)
        else:  # each space begins a word, so cutting before spaces cuts between words
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.splitter.findall(text)
        known = self.pieces.get
        return b"".join([self._piece(p) if (ids := known(p)) is None else ids for p in pieces])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit numbers."""
        if self.cut and any(s in text for s in self.special):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                            else self._encode_plain(part) for part in self.cut.split(text) if part)
        return self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        label = self.labels
        return b"".join([label[t] for t in memoryview(ids).cast("I")]).decode("utf-8", "replace")


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file's text, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_compiled: dict[int, TokenAutomaton] = {}


def compiled(vocabulary: str) -> TokenAutomaton:
    """The automaton of a vocabulary, compiled once in each Python process."""
    key = hash(vocabulary)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenAutomaton.from_json(vocabulary)
    return _compiled[key]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. Null
    and empty texts give no tokens and an empty decoded text; every row gives one
    row, also where ids repeat or are null. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, about 3 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [automaton.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()), pa.array([automaton.decode(i) for i in ids], pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary, decoded string")
