"""Streaming upkeep equals batch, across file splits, restarts and a failure after a write."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from catalog_analytics.plans import items, store, views
from catalog_analytics.streaming import views as stream_views
from catalog_analytics.streaming.sources import stream_listings
from tests.conftest import collect_rows
from tests.fixtures import EDGE_ROWS, listings_frame

CUTS = [(1, 3), (4, 7), (8, 10)]


def _run_views(spark, root, watched, hook=None):
    for view in stream_views.ALL_VIEWS:
        while True:
            query = stream_views.start_view_streams(stream_listings(spark, watched, 1), root, (view,),
                                                    on_batch_written=hook)[0]
            try:
                query.awaitTermination()
                break
            except StreamingQueryException as error:
                if "failure injected by the test" not in str(error):
                    raise


@pytest.fixture(scope="module")
def streamed(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    watched = root + "/incoming"
    edge = listings_frame(spark, EDGE_ROWS)
    failed = []

    def fail_once(view, batch_id):
        if batch_id == 1 and view not in failed:
            failed.append(view)
            raise RuntimeError("failure injected by the test")

    for first, last in CUTS:
        edge.where(F.col("seq").between(first, last)).coalesce(1).write.mode("append").parquet(watched)
        _run_views(spark, root, watched, fail_once)
    return root, edge, failed


def test_failure_was_injected(streamed):
    assert sorted(streamed[2]) == sorted(stream_views.ALL_VIEWS)


def test_recent_and_brand_equal_batch(spark, streamed):
    root, edge, _ = streamed
    batch_items = items.valid_items(edge)
    latest = stream_views.read_view(spark, root, stream_views.RECENT).select("day", "id", "payload")
    assert collect_rows(latest) == collect_rows(views.latest_item_per_day(batch_items).select("day", "id", "payload"))
    counts = stream_views.read_view(spark, root, stream_views.BRAND)
    assert collect_rows(counts) == collect_rows(views.brand_counts_per_day(batch_items))


def test_top_items_equal_batch_after_compaction(spark, streamed):
    root, edge, _ = streamed
    expected = collect_rows(views.top_items_per_color(views.color_index(items.valid_items(edge))).select(
        "color", "pos", "id"))
    assert collect_rows(stream_views.read_top_items(spark, root).select("color", "pos", "id")) == expected
    stream_views.compact_views(spark, root)
    assert collect_rows(stream_views.read_top_items(spark, root).select("color", "pos", "id")) == expected


def test_store_entries_equal_batch(spark, streamed):
    root, edge, _ = streamed
    batch_items = items.valid_items(edge)
    top = views.top_items_per_color(views.color_index(batch_items))
    expected = store.store_entries(views.latest_item_per_day(batch_items), views.brand_count_map(views.brand_counts_per_day(batch_items)), top)
    assert collect_rows(stream_views.read_store(spark, root)) == collect_rows(expected)
