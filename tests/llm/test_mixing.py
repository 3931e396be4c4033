"""Mixing sources: the flow, the targets and the choice of documents."""

from __future__ import annotations

import random

import pytest

from catalog_analytics.llm import mixing


def test_what_a_capped_source_cannot_take_is_shared_again():
    assert mixing.capped_targets({"a": 10, "b": 100, "c": 0}, {"a": 3, "b": 1, "c": 2}, 110, 2) == {"a": 20.0, "b": 90.0, "c": 0.0}


def test_repetition_is_used_only_where_needed():
    # The shared pattern could serve both sources; source 0 has nothing else.
    assert mixing.route([100, 100], [[0, 1], [1]], [100, 100], 2) == [100, 100]
    assert mixing.route([100, 100], [[0, 1], [1]], [150, 100], 2) == [150, 100]
    assert mixing.route([100], [[0]], [500], 2) == [200]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = [(k, [rng.choice(["a", "a", "a", "b", None])], rng.choice([0, 3, 50, 400, 9000])) for k in range(4000)]
    rows += [(k, ["b", "c"], 100) for k in range(4000, 4200)] + rows[:5]
    return spark.createDataFrame(rows, "key long, sources array<string>, size long")


def test_sources_reach_their_targets(spark, docs):
    wanted = lambda sizes: {source: size * share for (source, size), share in zip(sizes.items(), (1.6, 0.4, 1.0, 0.05))}
    mix = mixing.plan_mix(docs, wanted)
    assert list(mix.sizes) == ["a", "b", "c", None]
    rows = mixing.take(docs, mix).collect()
    assert len(rows) == docs.count() and all(0 <= row.copies <= 2 for row in rows)
    taken = lambda *names: sum(r.copies * r["row"]["size"] for r in rows if set(r["row"]["sources"]) <= set(names))
    for names in (("a",), (None,), ("b", "c")):
        target = sum(mix.targets[name] for name in names)
        assert abs(taken(*names) - target) <= max(0.002 * target, 50)
    again = mixing.take(docs, mixing.plan_mix(docs, wanted)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_little_to_leave_out_of_a_small_source(spark):
    docs = spark.createDataFrame([(k, ["a"], 300 if k % 7 == 3 else 1000) for k in range(21)], "key long, sources array<string>, size long")
    for passes in (0, 1):
        mix = mixing.plan_mix(docs, lambda sizes: {"a": (passes + 1) * sizes["a"] - 600})
        rows = mixing.take(docs, mix).collect()
        assert sum(row.copies * row["row"]["size"] for row in rows) == mix.targets["a"]
        assert {row.copies for row in rows} == {passes, passes + 1}


def test_empty_table(spark, docs):
    mix = mixing.plan_mix(docs.limit(0), lambda sizes: {})
    assert mixing.take(docs.limit(0), mix).count() == 0
