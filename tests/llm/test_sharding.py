"""Shard placement."""

from __future__ import annotations

from collections import Counter

import pytest

from catalog_analytics.llm import sharding


def test_shards_own_equal_parts_and_keep_them():
    names = [f"s{k}" for k in range(20)]
    before = sharding.slot_owners(names)
    slots = Counter(before)
    assert len(slots) == 20 and max(slots.values()) - min(slots.values()) <= 1
    after = sharding.slot_owners(names[:-1])
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)


def test_equal_keys_share_a_shard(spark):
    docs = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), *[(f"k{n}", n) for n in range(500)]], "shard string, slot int")
    placed = sharding.place(docs, "shard", ["x", "y", "z"]).collect()
    assert len(placed) == 504
    by_key = {}
    for row in placed:
        by_key.setdefault(row["row"]["shard"], set()).add(row.shard)
    assert all(len(shards) == 1 for shards in by_key.values())
    assert {row.shard for row in placed} == {"x", "y", "z"}


@pytest.mark.parametrize("shards, size", [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_unusable_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        sharding.slot_owners(shards, size)
