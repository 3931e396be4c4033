"""The similarity join against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from catalog_analytics.llm import overlap
from catalog_analytics.llm.overlap import Threshold


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(rows: list[tuple], n: int, least: int, parts: int) -> dict:
    sets = {key: shingles(text, n) for key, text in rows}
    parent = {key: key for key in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and parts * shared >= least * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def family(rng: random.Random, size: int, copies: int, edits: int) -> list[str]:
    base = [f"w{rng.randrange(3000)}" for _ in range(size)]
    out = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    common = " ".join(f"w{k}" for k in range(40))
    texts = [None, "", "  \n", "one", "ONE", "one two three", "one two three", "É é", "é é", "x " * 30_000]
    for size, copies, edits in [(6, 6, 1), (12, 12, 1), (25, 20, 2), (60, 30, 4), (150, 90, 6), (900, 6, 40)]:
        texts += family(rng, size, copies, edits)
    texts += [f"{common} {text}" for text in family(rng, 50, 1, 0) * 1 + [" ".join(f"u{rng.randrange(10**6)}" for _ in range(50)) for _ in range(30)]]
    texts += texts[40:45]
    return [(k, text) for k, text in enumerate(rng.sample(texts, len(texts)))]


@pytest.mark.parametrize("n, least, block", [(4, 85, 1024), (5, 80, 32)])
def test_components_match_all_pairs(spark, rows, n, least, block, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", block)
    monkeypatch.setattr(overlap, "SMALL_GROUP", 16)
    docs = spark.createDataFrame([(k, text, k) for k, text in rows], "doc_id long, text string, set long")
    found = overlap.similar_texts(docs, n=n, threshold=Threshold(least, 100)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components(rows, n, least, 100)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(4)
    threshold = Threshold(85, 100)
    for size in [7, 8, 12, 13, 20, 24, 25, 40, 100, 500, 3000]:
        for _ in range(40):
            base = rng.integers(0, 2**63, size).astype(np.uint64)
            dropped = int(size * 0.15)  # the most that still leaves a similarity of 0.85
            other = np.sort(base[rng.permutation(size)[dropped:]])
            assert np.intersect1d(overlap.signatures(np.sort(base), threshold), overlap.signatures(other, threshold)).size


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(5, text), (3, text + " end"), (9, "other words here"), (9, "other words here"), (10, None), (11, None), (12, "other words here")]
    kept = overlap.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.doc_id for row in kept.collect()) == [3, 9, 10, 11]


def test_unlike_texts_of_one_id_are_judged_apart(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(1, text), (5, text), (5, "a text that stands nowhere else"), (5, None), (7, "a text that stands nowhere else")]
    kept = overlap.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(row.doc_id, row.text) for row in kept.collect()} == {rows[0], rows[2], rows[3]}


def test_empty_table(spark):
    assert overlap.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_on_both_sides_of_a_sketch_length(spark):
    words = [f"w{k}" for k in range(1150)]
    rows = [(1, " ".join(words[:1000])), (2, " ".join(words[:1100])), (3, " ".join(words[500:1150])), (4, " ".join(reversed(words)))]
    found = overlap.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_sketch_folds_to_half_its_length():
    grams = overlap.ngrams(" ".join(f"w{k}" for k in range(1500)), 5)
    long, short = overlap.sketch(grams, 2048), overlap.sketch(grams, 1024)
    assert (long[:16] ^ long[16:]).tolist() == short.tolist()
