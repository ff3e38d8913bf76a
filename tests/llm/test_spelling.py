"""Spelling variants against comparing all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from churnwise.llm import spelling
from churnwise.session import share_package


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts, least_letters=5, least_count=3):
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    out, form = {}, {}
    for word, n in words.items():
        around = sorted((-m, w) for w, m in words.items() if near(word, w))
        best = around[0] if around and -around[0][0] >= 2 * n else None
        form[word] = best[1] if best else None
        out[word] = (n, len(around), -best[0] if best else None)
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, *out[word])
    return out


def made_up_texts(seed, alphabet, lengths, words, count):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice(alphabet) for _ in range(rnd.choice(lengths))) for _ in range(words)]
    return [" ".join(rnd.choice(vocabulary[:1 + int(len(vocabulary) * rnd.random() ** 2)]) for _ in range(40)) for _ in range(count)]


def test_composed_acceptors_find_each_pair_once():
    rnd = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(rnd.choice("abé") for _ in range(rnd.randint(0, 6))) for _ in range(30)})
        found = [tuple(sorted(p)) for p in spelling.near_places(words)]
        assert len(set(found)) == len(found)
        assert set(found) == {(i, j) for j in range(len(words)) for i in range(j) if near(words[i], words[j])}


def test_acceptor_shares_states():
    words = sorted(a + "x" * 50 + b for a in "abcd" for b in ("ing", "ed", ""))
    assert len(spelling.Acceptor(words).final) < 60


@pytest.mark.parametrize("group_letters", [8, 1 << 18])
def test_variants_match_all_pairs(spark, monkeypatch, group_letters):
    share_package(spark)
    monkeypatch.setattr(spelling, "GROUP_LETTERS", group_letters)
    texts = made_up_texts(2, "abA", (4, 5, 6, 7), 300, 60) + made_up_texts(3, "xyzé×", (5, 6, 9), 200, 40)
    texts += [None, "", "  ", "a" * 5000 + " " + "a" * 4999, ("b" * 3000 + "c" + "b" * 3000 + " ") * 3, ("b" * 6000 + " ") * 7] + ["a" * 5000 + " " + "a" * 4999] * 4
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert found == plain_variants(texts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0
