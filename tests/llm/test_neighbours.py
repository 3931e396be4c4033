"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from catalog_analytics.llm import neighbours
from catalog_analytics.llm.meetings import question_blocks


def found(spark, rows, queries, **options):
    kind = "vec_id long, embedding array<float>, rank int"
    result = neighbours.nearest(spark.createDataFrame(rows, kind), spark.createDataFrame(queries, kind), **options)
    lists = {}
    for row in result.orderBy("query_id", "rank").collect():
        assert row["rank"] == len(lists.setdefault(row.query_id, [])) + 1
        lists[row.query_id].append((row.vec_id, row.score))
    return lists


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(1500, 24)), rng.normal(size=24) + 0.05 * rng.normal(size=(1500, 24))]).astype(np.float32)
    rows = [(k, point.tolist(), 0) for k, point in enumerate(points)]
    lists = found(spark, rows, rows[::50], shard_sizes=(1000, 1000))
    exact = points.astype(float)
    lengths = np.linalg.norm(exact, axis=1)
    hits = 0
    for query, near in lists.items():
        cosines = exact @ exact[query] / lengths / lengths[query]
        assert all(abs(cosines[k] - score) < 1e-12 for k, score in near)
        cosines[query] = -2
        hits += len({k for k, _ in near} & set(np.lexsort((np.arange(3000), -cosines))[:5].tolist()))
    assert len(lists) == 60 and hits >= 0.9 * 300


@pytest.mark.parametrize("above_zero", [False, True])
def test_a_third_of_the_vectors_is_equal(spark, above_zero):
    rng = np.random.default_rng(3)
    # Rounding puts a vector's distance to itself on either side of zero.
    units = neighbours._unit(rng.normal(size=(200, 24)).astype(np.float32).astype(float))
    copy = next(u for u in units if (1 - np.einsum("d,d->", u, u) > 0) == above_zero)
    points = np.concatenate([rng.normal(size=(800, 24)), np.tile(copy, (400, 1))]).astype(np.float32)[rng.permutation(1200)]
    rows = [(k, point.tolist(), 0) for k, point in enumerate(points)]
    lists = found(spark, rows, rows[::20], shard_sizes=(700, 700))
    exact = points.astype(float)
    lengths = np.linalg.norm(exact, axis=1)
    hits = 0
    for query, near in lists.items():
        cosines = np.round(exact @ exact[query] / lengths / lengths[query], 12)
        cosines[query] = -2
        hits += len({k for k, _ in near} & set(np.lexsort((np.arange(1200), -cosines))[:5].tolist()))
    assert len(lists) == 60 and hits >= 0.95 * 300


def test_unusable_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (4, [0.0, 2.0], 0), (3, [0.0, 1.0], 0), (5, None, 0), (6, [0.0, 0.0], 0), (7, [nan, 1.0], 0), (8, [inf, 1.0], 0), (9, [None, 1.0], 0)]
    lists = found(spark, rows, rows)
    assert lists == {1: [(3, 0.0), (4, 0.0)], 3: [(4, 1.0), (1, 0.0)], 4: [(3, 1.0), (1, 0.0)]}


def test_repeated_rows_and_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 3.0], 0), (4, [-1.0, 0.0], 0)]
    lists = found(spark, rows + rows, rows + rows, k=2)
    near = {query: [k for k, _ in row] for query, row in lists.items()}
    # The second row's id asks with its smallest vector, [0, 1].
    assert near == {1: [2, 3], 2: [3, 1], 3: [2, 1], 4: [2, 3]}


def test_queries_are_not_broadcast(spark):
    rows = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(40)], "vec_id long, embedding array<float>")
    near = neighbours.nearest(rows, rows, shard_sizes=(10, 10))
    assert near.count() == 200
    near.collect()
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_query_blocks_grow_with_the_number_of_shards():
    assert [question_blocks(n, (10, 100), shards) for n, shards in ((0, 1), (95, 1), (9_500, 1), (950, 32), (150, 32), (9_500, 640))] == [1, 10, 95, 10, 2, 95]


def test_pieces_grow_up_to_a_bound():
    assert [neighbours._pieces(n, (10, 100)) for n in (0, 10, 11, 640, 6_400, 64_000)] == [1, 1, 2, 64, 64, 640]


def test_empty_tables(spark):
    assert found(spark, [], []) == {}
    assert found(spark, [(1, [1.0], 0)], []) == {}
