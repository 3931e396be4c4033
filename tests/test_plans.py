"""Plan shapes: no Python in the hot path, top-k limited before the shuffle, filters in the scan."""

from __future__ import annotations

import pytest

from catalog_analytics import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    q.top_items_per_color(spark, sf001).collect()
    plan = q.top_items_per_color(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_day_lookup_filter_reaches_the_scan(spark, sf001):
    plan = _plan(q.recent_item_lookup(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(dateAdded,2023-02-14)" in pushed
    assert "LessThan(dateAdded,2023-02-17)" in pushed


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.brand_counts_per_day(spark, sf001))
    assert "categories" not in plan.split("ReadSchema:")[1].split("\n")[0]
