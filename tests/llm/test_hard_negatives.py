"""Hard negatives against a plain search, and exact products against Python's integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_analytics.llm import hard_negatives
from catalog_analytics.llm.queries import embedding_hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, anchor_id string"


def plain(rows, is_anchor):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor, (own, label) in usable.items():
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, (v, l) in usable.items() if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
                found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 9e4])
def test_exact_products(size):
    draw = np.random.default_rng(3)
    left, right = (draw.integers(-size, size, (n, 1500)) for n in (4, 6))
    assert (hard_negatives.exact_products(left, right) == left @ right.T).all()
    huge = np.array([[2**31, -(2**30)], [-(2**31), 5]])
    assert hard_negatives.exact_products(huge, huge).tolist() == (huge @ huge.T).tolist()
    assert hard_negatives.exact_products(np.zeros((2, 0), int), np.zeros((1, 0), int)).tolist() == [[0], [0]]


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", (10, 10))
    draw = np.random.default_rng(4)
    vectors = draw.normal(0.2, 0.5, (400, 8)).round(1)
    rows = [(i, v.tolist(), i % 4, "x") for i, v in enumerate(vectors)]
    # Many equal vectors, a repeated row, an id that stands alone in its label, and rows that take no part.
    rows += [(1000 + i, rows[0][1], i % 2, None) for i in range(150)] + [rows[20], (20000, [1.0] * 8, 9, "x"), (9000, [], 1, "x")]
    rows += [(30000, None, 1, "x"), (30020, [1.0] * 8, None, "x"), (30040, [math.nan] * 8, 1, "x"), (30060, [None] * 8, 1, "x"), (None, [1.0] * 8, 1, "x")]
    got = hard_negatives.mine(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 20 == 0)
    # Blocks of anchors, copied for each block of vectors, are never broadcast.
    assert "SortMergeJoin" in got._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


def test_query_changes_labels_first(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0.3, 0.5, 6).tolist(), i % 10) for i in range(700)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    single = [(i, np.float32(v).astype(float).tolist(), (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    assert sorted(map(tuple, embedding_hard_negatives(spark, str(tmp_path)).collect())) == plain(single, lambda i: i % 100 == 0)
