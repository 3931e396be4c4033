"""Merging into and withdrawing from the stored views, and replacing a stored table in one step."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catalog_analytics import queries
from catalog_analytics.plans import items, store, store_changes, views
from catalog_analytics.sources.folders import current_table, replace_table
from tests.fixtures import DIRTY_ROWS, EDGE_ROWS, listings_frame

STORE = "store_key string, kind string, member string, score double, value string"


def entries(table) -> dict:
    """Store rows by key and member; brand counts as objects."""
    return {
        (r.store_key, r.member): (r.kind, r.score, json.loads(r.value) if r.store_key.startswith("event:Brand:") else r.value)
        for r in table.collect()
    }


def built(some_items):
    counts = views.brand_count_map(views.brand_counts_per_day(some_items))
    return store.store_entries(views.latest_item_per_day(some_items), counts, views.color_index(some_items))


def test_merge_rules(spark):
    later = '{"dateAdded":"2021-05-04T22:00:00Z","id":"kept"}'
    old = [
        ("event:Recent:2021-05-04", "string", None, None, later),
        ("event:Recent:2021-05-03", "string", None, None, '{"dateAdded":"2021-05-03T01:00:00Z","id":"old"}'),
        ("event:Brand:2021-05-04", "string", None, None, '{"Birch": 5, "Elm": 1}'),
        ("event:Brand:1999-01-01", "string", None, None, '{ "Elm" : 2 }'),
        ("event:Color:Green", "zset", "m", 7.0, None),
        ("lock:feed", "string", None, None, "x"),
    ]
    new = items.valid_items(listings_frame(spark, EDGE_ROWS))
    merged = store.upsert_store(
        spark.createDataFrame(old, STORE), views.latest_item_per_day(new), views.brand_counts_per_day(new), views.color_index(new)
    )
    texts = {r.store_key: r.value for r in merged.where("member is null").collect()}
    assert texts["event:Recent:2021-05-04"] == later
    assert json.loads(texts["event:Recent:2021-05-03"])["id"] == "s1"
    assert json.loads(texts["event:Brand:2021-05-04"]) == {"Birch": 8, "Elm": 1, "Alder": 2, "Cedar": 1}
    assert texts["event:Brand:1999-01-01"] == '{ "Elm" : 2 }' and texts["lock:feed"] == "x"
    assert merged.where("store_key = 'event:Color:Green'").count() == 3


@pytest.mark.parametrize("withdrawn", ["seq in (2, 3, 8)", "seq = 4", "seq >= 0", "seq is null", "seq in (7, 9, 11)"])
def test_withdrawal_equals_views_of_the_rest(spark, withdrawn):
    all_items = items.valid_items(listings_frame(spark, EDGE_ROWS + DIRTY_ROWS))
    changes = store.withdrawal_changes(all_items, F.expr(withdrawn))
    before, after = entries(built(all_items)), entries(built(all_items.where(f"not ({withdrawn})")))
    assert entries(store.apply_changes(built(all_items), changes)) == after
    found = {(r.store_key, r.member): r.action for r in changes.collect()}
    assert found == {key: "set" if key in after else "delete" for key in before if before[key] != after.get(key)}


def test_stopped_write_leaves_the_old_table(spark):
    folder = tempfile.mkdtemp(prefix="versions-test-")
    replace_table(spark.range(3), folder)
    with pytest.raises(Exception, match="failure made by the test"):
        replace_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("failure made by the test"))).otherwise(F.col("id")).alias("id")), folder)
    assert current_table(spark, folder).count() == 3
    replace_table(spark.range(6), folder)
    assert current_table(spark, folder).count() == 6


def test_withdrawn_day_of_the_listings(spark, sf001):
    folder = tempfile.mkdtemp(prefix="withdraw-test-")
    queries.withdraw_feed_day(spark, sf001, output_path=folder)
    listings = spark.read.parquet(f"{sf001}/listings.parquet").where("ingested_at is null or to_date(ingested_at) != '2023-02-15'")
    assert entries(current_table(spark, f"{folder}/store")) == entries(built(items.valid_items(listings)))


def received_over_days(spark):
    """Items of the edge rows, three a day; copies and late items among them, and the first of two ties comes later."""
    all_items = items.valid_items(listings_frame(spark, EDGE_ROWS + DIRTY_ROWS), keep=("ingested_at",))
    turn = F.when(F.col("seq") == 2, 9).otherwise(F.col("seq"))
    return all_items.withColumn("ingested_at", F.timestamp_seconds(F.lit(1620345600) + F.floor(turn / 3) * 86400 + 86399))


def test_changes_of_each_day_equal_those_between_stores(spark):
    received = received_over_days(spark).persist()
    changes = store_changes.changes_per_day(received).persist()
    days = [r.day for r in received.select(F.to_date("ingested_at").cast("string").alias("day")).distinct().sort("day").collect()]
    before, count = {}, 0
    for day in days:
        after = entries(built(received.where(F.to_date("ingested_at") <= day)))
        found = changes.where(F.col("batch_day") == day)
        count += found.count()
        assert entries(found) == {key: entry for key, entry in after.items() if before.get(key) != entry}
        assert entries(store_changes.store_after(changes, day)) == after
        before = after
    assert len(days) > 3 and changes.count() == count


def test_log_grows_by_new_days_alone(spark, tmp_path):
    received, log = received_over_days(spark), f"{tmp_path}/log"
    early = received.where("to_date(ingested_at) < '2021-05-09'")
    assert store_changes.extend_log(received.where("false"), log).count() == 0
    first = store_changes.extend_log(early, log)
    assert entries(store_changes.store_after(first)) == entries(built(early))
    os.remove(f"{log}/through=20210508/_SUCCESS")  # as if the run had been stopped
    assert store_changes.read_log(spark, log).count() == 0
    store_changes.extend_log(early, log)
    kept = {path: path.stat().st_mtime_ns for path in (tmp_path / "log").rglob("*.parquet")}
    for _ in range(2):  # the second run finds nothing new
        extended = store_changes.extend_log(received, log)
        assert sorted(map(repr, extended.collect())) == sorted(map(repr, store_changes.changes_per_day(received).collect()))
    assert all(path.stat().st_mtime_ns == written for path, written in kept.items())
    assert len(list((tmp_path / "log").glob("through=*"))) == 2


def test_change_log_of_the_listings(spark, sf001):
    changes = queries.store_changes_per_day(spark, sf001)
    assert changes.select("batch_day", "store_key", "member").distinct().count() == changes.count()
    assert entries(store_changes.store_after(changes)) == entries(queries.kv_export(spark, sf001))
