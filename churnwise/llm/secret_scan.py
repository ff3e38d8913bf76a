"""Secrets in text: known forms by pattern, unknown ones by tests of randomness.

A secret without a known form still looks random. Long unbroken strings are read
in the encoding that their characters suggest, and three tests ask whether they
look like random draws from its alphabet: a chi-squared test of uniform letters,
a runs test around the alphabet's middle, and the correlation of neighbours. For
an ordinary string, such as a long word, the chance of passing falls with its
length. Strings that pass are reported while the expected share of ordinary
strings among a document's reports stays under a bound (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known forms: a name with a value of 12 or more characters, an access key id, a hexadecimal string.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

# "=" is padding only at a string's end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")
# Encodings by alphabet, the smallest that holds a string is assumed.
ENCODINGS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
VALUES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
PASS_LEVEL = 0.001  # a random string fails each test this often
FALSE_SHARE = 0.01  # bound on the expected share of ordinary strings among the reports
# Chi-squared per character that ordinary strings have beyond random ones, as a share of the alphabet's
# size: they use a quarter of the characters or less.
ORDINARY_EXCESS = 0.04


def _upper(z: float) -> float:
    """The chance that a standard normal number exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def _chi_squared_z(statistic: float, freedom: float) -> float:
    """Wilson and Hilferty's normal form of a chi-squared statistic."""
    spread = 2 / (9 * freedom)
    return ((statistic / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)


def ordinary_chance(text: str) -> float:
    """The chance that an ordinary string of this length looks as random as ``text``; 1 if it fails a test."""
    text = text.rstrip("=")
    encoding = next((v for v in VALUES.values() if all(c in v for c in text)), None)
    if encoding is None:
        return 1.0
    kinds = sum(any(c in group for c in text) for group in (ENCODINGS["base62"][:10], ENCODINGS["base62"][10:36], ENCODINGS["base62"][36:]))
    if kinds < 2:  # words are letters of one case, numbers are digits
        return 1.0
    values, size, count = [encoding[c] for c in text], len(encoding), len(text)
    statistic = sum(n * n for n in Counter(values).values()) * size / count - count
    if _upper(_chi_squared_z(statistic, size - 1)) < PASS_LEVEL:
        return 1.0
    high = [v >= size / 2 for v in values]
    above = sum(high)
    below = count - above
    if not above or not below:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * above * below / count
    variance = (mean - 1) * (mean - 2) / (count - 1)
    middle = (size - 1) / 2
    products = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:]))
    correlation = products / ((size * size - 1) / 12) / math.sqrt(count - 1)
    if 2 * _upper(abs(runs - mean) / math.sqrt(variance)) < PASS_LEVEL or 2 * _upper(abs(correlation)) < PASS_LEVEL:
        return 1.0
    # under the ordinary hypothesis the statistic is larger by an excess that grows with the length
    excess = ORDINARY_EXCESS * size * count
    spread = math.sqrt(2 * (size - 1 + 2 * excess))
    return _upper((size - 1 + excess - statistic) / spread)


def random_spans(text: str) -> list[tuple[int, int]]:
    """Strings that look random, chosen together so that few of them are ordinary."""
    found = sorted((ordinary_chance(m[0]), m.start(), m.end()) for m in CANDIDATE.finditer(text))
    passed = max((i + 1 for i, (p, _, _) in enumerate(found) if p <= FALSE_SHARE * (i + 1) / len(found)), default=0)
    return sorted((a, b) for _, a, b in found[:passed])


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("random", *span) for span in random_spans(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: the kind, start and end (exclusive) of each secret, in characters.

    Null and empty texts have none. Rows are judged one by one, so repeated or
    null ids change nothing. Other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>")


def hide_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; rows, columns and nulls stay."""
    place = docs.columns.index(text_col)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, text in enumerate(texts):
                spans = secret_spans(text) if text else []
                if spans:
                    parts, at = [], 0
                    for _, start, end in spans:
                        if start >= at:
                            parts += [text[at:start], mark]
                        at = max(at, end)
                    texts[i] = "".join(parts) + text[at:]
            columns = [*batch.columns[:place], pa.array(texts, batch.schema.field(place).type), *batch.columns[place + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(hide, docs.schema)
