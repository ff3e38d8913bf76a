"""The toxicity classifier on texts made up for the tests."""

import random

import numpy as np

from churnwise.llm import toxicity
from churnwise.session import share_package

WORDS = "river stone light under quick seven paper green silent window garden lösen".split()


def made_up_rows(count):
    """Every third text holds one of two made-up insults."""
    rnd = random.Random(7)
    for i in range(count):
        words = [rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(rnd.randint(3, 200))]
        if i % 3 == 0:
            words.insert(rnd.randint(0, len(words)), rnd.choice(["Grumblefink", "zorgnutter"]))
        yield i, " ".join(words), int(i % 3 == 0)


def test_held_out_texts_are_told_apart(spark):
    share_package(spark)
    rows = list(made_up_rows(600))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, toxic int, bucket string, score int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert np.mean(right) > 0.97


def test_odd_rows_and_missing_labels(spark):
    share_package(spark)
    odd = spark.createDataFrame([(1, None, 1), (2, "", None), (2, "x", 0), (None, "y" * 3_000_000, 1)], "doc_id bigint, text string, toxic int")
    for labels in (odd.select("doc_id", "toxic"), odd.select("doc_id", "toxic").limit(0)):
        scores = toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd.select("doc_id", "text"), labels)).collect()
        assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.score_toxicity(odd.limit(0), toxicity.fit_toxicity(odd.limit(0), odd)).count() == 0


def test_grams_do_not_cross_texts():
    texts = [b"One two", b"", b"two One", "zwölf".encode()]
    number, bucket = toxicity.gram_buckets(texts)
    for i, text in enumerate(texts):
        assert bucket[number == i].tolist() == toxicity.gram_buckets([text])[1].tolist()
    assert toxicity.gram_buckets([b"ONE TWO"])[1].tolist() == toxicity.gram_buckets([texts[0]])[1].tolist()
