"""Toxicity scores. All insults and disguises here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_analytics.llm import toxicity

PLAIN = "what a fine day it is to walk along the river and talk about some good books with old friends".split()


def table(spark, n=240):
    rng = random.Random(1)
    rows = []
    for k in range(n):
        words = [rng.choice(PLAIN) for _ in range(30)]
        if k % 4 == 0:
            words.insert(rng.randrange(30), rng.choice(["idiot", "moron", "loser"]))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark)
    letters = toxicity.learn_letters(docs)
    return letters, toxicity.learn_words(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), letters)


@pytest.mark.parametrize("noisy", ["1d10t", "IDIOT!!!", "idiooot", "i d i o t", "i.d.i.o.t", "1 d i 0 t", "iiddiioott", "idi" + "o" * 60 + "t"])
def test_disguises_are_read(model, noisy):
    assert "idiot" in toxicity.Reader(model[0]).words(f"you are an {noisy}")


@pytest.mark.parametrize("mark", [" ", "."])
@pytest.mark.parametrize("before", range(11, 19))
def test_long_rows_of_letters_are_read_as_one(model, before, mark):
    row = "talk" * before + "idiot" + "talk" * 9
    assert "idiot" in toxicity.restore(" ".join(row), model[0])
    assert any("idiot" in word for word in toxicity.Reader(model[0]).words(mark.join(row)))


def test_long_words_are_read_from_their_start(model):
    found = toxicity.Reader(model[0]).words("an 1d10t" + "walkalongtheriver" * 4 + " and " + "talk" * 20_000 + "ing")
    assert any(word.startswith("idiot") and len(word) > 60 for word in found)


def test_plain_words_are_left_alone(model):
    assert toxicity.Reader(model[0]).words("Some good books, 1999 and 3rd") >= {"some", "good", "books", "and", "1999"}


def test_scores(spark, model):
    texts = ["what a fine moron", "what a fine m0r0n", "l o s e r talk", "what a fine day", "", None, "\U0001f642" * 5, "walk " * 50_000, "a b " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "score int, text string")
    scores = [row.found for row in docs.select("score", toxicity.score(F.col("text"), *model).alias("found")).orderBy("score").collect()]
    assert all(s >= 0.5 for s in scores[:3]) and all(0 <= s < 0.5 for s in scores[3:])


def test_copies_of_one_text_teach_no_innocent_words():
    bad = [{"idiot", f"w{k}"} for k in range(20)] + [{"idiot", "teapot"}] * 20
    words = toxicity.boost(bad + [{f"v{k}"} for k in range(40)], np.array([True] * 40 + [False] * 40))
    assert next(iter(words.weights)) == ("idio*", 1) or next(iter(words.weights)) == ("idiot", 1)
    assert ("teapot", 1) not in words.weights


def test_without_texts_or_labels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int")
    letters = toxicity.learn_letters(docs)
    words = toxicity.learn_words(docs, docs, letters)
    one = spark.createDataFrame([("an idiot",)], "text string").select(toxicity.score(F.col("text"), letters, words).alias("s")).first()
    assert one.s < 0.5
