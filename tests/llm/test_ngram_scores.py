"""Language-model scores against plain counts, and the number lists behind them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_analytics.llm import ngram_scores
from catalog_analytics.llm.queries import document_likelihoods

WORDS = "the The of a a a river runs, über STRASSE 日本 x1 , .   \x1c".split(" ")


def plain(rows, is_training):
    """Scores by exact counts; pair counts are quantised in the library, so its scores may differ a little."""
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    texts = [(key, re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + ["<end>"]) for key, text in rows]
    words, pairs = Counter(), Counter()
    for key, tokens in texts:
        if is_training(key):
            words.update(tokens)
            pairs.update(zip(["<end>", *tokens], tokens))
    total = sum(words.values())
    alone = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))
    after = lambda v, w: (pairs[v, w] + ngram_scores.PRIOR * alone(w)) / (words[v] + ngram_scores.PRIOR)
    return {
        key: (len(t), sum(w in words for w in t), total, sum(math.log10(alone(w)) for w in t), sum(math.log10(after(v, w)) for v, w in zip(["<end>", *t], t)))
        for key, t in texts
    }


def check(found, expected):
    assert len(found) == len(expected)
    for key, *measures in found:
        assert measures[:3] == list(expected[key][:3])
        assert measures[3] == pytest.approx(expected[key][3])
        assert measures[4] == pytest.approx(expected[key][4], abs=0.02 * expected[key][0])


def texts(n):
    draw = random.Random(2)
    rows = [(k, draw.choice(" \n\t").join(draw.choices(WORDS, k=draw.randrange(40)))) for k in range(n)]
    # Null, empty and blank texts, one very long text, one long word, and copies.
    return rows + [(n, None), (n + 1, ""), (n + 2, " \x0b"), (n + 3, "the river " * 3000), (n + 4, "y" * 10**5), *[(n + 5 + k, rows[1][1]) for k in range(100)]]


@pytest.mark.parametrize("chunk_tokens", [700, 4_000_000])
def test_equals_plain_counts(spark, chunk_tokens):
    rows = texts(300)
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "id long, text string, score string")
    found = ngram_scores.score(docs, F.col("id") % 5 != 0, "id", chunk_tokens=chunk_tokens)
    check(found.collect(), plain(rows, lambda k: k % 5))


def test_without_rows_or_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ngram_scores.score(docs.limit(0), F.lit(True)).count() == 0
    only = ngram_scores.score(docs, F.lit(None).cast("boolean")).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, 0)


@pytest.mark.parametrize("top", [2, 300, 2**40, 2**64 - 1])
def test_ascending_numbers(top):
    draw = random.Random(top)
    numbers = np.array(sorted({draw.randrange(top) for _ in range(500)} | {top - 1}), np.uint64)
    packed = ngram_scores.Ascending(ngram_scores.Ascending.pack(numbers))
    assert (packed.all() == numbers).all()
    wanted = np.array([draw.randrange(top) for _ in range(500)] + [0, top, 2**64 - 1], np.uint64)
    place, equal = packed.find(wanted)
    assert (place == np.searchsorted(numbers, wanted)).all()
    assert (equal == np.isin(wanted, numbers)).all()


def test_query_holds_out_a_tenth(spark, tmp_path):
    rows = texts(200)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_likelihoods(spark, str(tmp_path)).collect()
    held = {r.doc_id for r in found if r.held_out}
    assert 10 < len(held) < 60
    check([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found], plain(rows, lambda k: k not in held))
