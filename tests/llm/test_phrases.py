"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from churnwise.llm import phrases
from churnwise.session import share_package

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def counted(rows, longest):
    """Occurrences of every phrase, by language and word count."""
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, support, top, longest=3):
    counts, totals = counted(rows, longest)
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < support:
            continue
        longer = [n for (other, w), n in counts.items() if other == lang and len(w) > len(words) and n >= support
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    return {(lang, rank, *row[2:]) for lang, own in found.items() for rank, row in enumerate(sorted(own)[:top], 1)}


def made_up_rows(count):
    rnd, words = random.Random(3), "the of New York Québec straße a b c \x85x 12 re-do".split(" ")
    rows = [(i, "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rnd.randint(0, 60))),
             rnd.choice(["en", "fr", None])) for i in range(count)]
    return rows + [(None, None, "en"), (count, "", "de"), (count + 1, " .,\n", "de"), (1, "New York", "en"), (1, "New York", "en")]


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_collocations_match_plain_counting(spark, monkeypatch, shard_bytes):
    share_package(spark)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rows = made_up_rows(150)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for support, top in ((3, 40), (10, 2000)):
        assert {tuple(r) for r in phrases.collocations(table, support=support, top=top).collect()} == plain_collocations(rows, support, top)


def test_shards_of_uneven_size_lose_no_phrase(spark, monkeypatch):
    """One text holds most of the words, so its shard is mined at a support of its own."""
    share_package(spark)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    rows = [(0, "one two three. " * 2000, "en")] + made_up_rows(40)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    counts, totals = counted(rows, 3)
    found = {(r["lang"], r["phrase"]): r["n"] for r in phrases.frequent_phrases(table, support=20).collect() if r["n"]}
    want = {(lang, " ".join(words)): n for (lang, words), n in counts.items() if n >= 20}
    assert found == want | {(lang, None): n for lang, n in totals.items() if n}


def test_texts_without_phrases(spark):
    share_package(spark)
    table = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id bigint, text string, lang string")
    assert phrases.collocations(table).count() == 0 and phrases.collocations(table.limit(0)).count() == 0
