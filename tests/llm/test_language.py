"""Language identification on small invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from catalog_analytics.llm import language

WORDS = {
    "en": "the of and to in is that it was for on are with they this have from one had by word".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}


def sample(seed: int, n: int):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choice(words) for _ in range(25))) for lang, words in WORDS.items() for _ in range(n)]


def test_held_out_texts(spark):
    profiles = language.learn(spark.createDataFrame([*sample(1, 20), (None, "x y"), ("en", None), ("en", "")], "lang string, text string"))
    assert profiles.languages == ["de", "en", "es"]
    held = spark.createDataFrame(sample(2, 30), "lang string, text string").select("lang", language.identify(F.col("text"), profiles).alias("found"))
    rows = held.collect()
    assert sum(row.lang == row.found.lang_pred for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.found.score <= 1 for row in rows)


def test_texts_without_letters_and_without_profiles(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 34 !?",), ("der und " * 40_000,)], "text string")
    known = language.learn(spark.createDataFrame(sample(1, 5), "lang string, text string"))
    assert [r.f.lang_pred for r in texts.select(language.identify(F.col("text"), known).alias("f")).collect()] == ["und", "und", "und", "de"]
    nothing = language.learn(spark.createDataFrame([], "lang string, text string"))
    assert {r.f.lang_pred for r in texts.select(language.identify(F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_rare_scripts_have_letters(spark):
    old = "\U00020000\U00020001\U00020002 "
    profiles = language.learn(spark.createDataFrame([*sample(1, 5), ("zh", old * 9)], "lang string, text string"))
    texts = spark.createDataFrame([(old,), ("\U0001f642 der und von",), ("\U0001f642",)], "text string")
    assert [r.f.lang_pred for r in texts.select(language.identify(F.col("text"), profiles).alias("f")).collect()] == ["zh", "de", "und"]
