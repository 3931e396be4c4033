"""The views on hand-made rows whose answers are known."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from catalog_analytics.plans import items, lookups, views
from tests.fixtures import DIRTY_ROWS, EDGE_ROWS, listings_frame


@pytest.fixture(scope="module")
def edge_items(spark):
    return items.valid_items(listings_frame(spark, EDGE_ROWS))


@pytest.fixture(scope="module")
def dirty_listings(spark):
    return listings_frame(spark, EDGE_ROWS + DIRTY_ROWS)


def test_days_follow_utc_offsets(edge_items):
    days = dict(edge_items.select("seq", "day").collect())
    assert days[7] == "2021-05-05"
    assert days[8] == "2021-05-03"


def test_latest_item_per_day(edge_items):
    latest = {r.day: r.id for r in views.latest_item_per_day(edge_items).collect()}
    # s2 and s3 tie on the instant; s2 arrived first. The fraction makes s7 later than s8.
    assert latest == {"2021-05-03": "s1", "2021-05-04": "s2", "2021-05-05": "s6", "2021-05-06": "s7"}


def test_brand_counts_count_every_row(edge_items):
    counts = {(r.day, r.brand): r.item_count for r in views.brand_counts_per_day(edge_items).collect()}
    assert counts == {
        ("2021-05-03", "Alder"): 1,
        ("2021-05-04", "Birch"): 3,
        ("2021-05-04", "Alder"): 2,
        ("2021-05-04", "Cedar"): 1,
        ("2021-05-05", "Cedar"): 1,
        ("2021-05-06", "Alder"): 2,
    }


def test_first_brand_only(edge_items):
    first = {r.day: (r.brand, r.item_count) for r in views.first_brand_count_per_day(edge_items).collect()}
    assert first["2021-05-04"] == ("Alder", 2)


def test_brand_count_map_is_ordered(edge_items):
    maps = dict(views.brand_count_map(views.brand_counts_per_day(edge_items)).collect())
    assert list(json.loads(maps["2021-05-04"]).items()) == [("Birch", 3), ("Alder", 2), ("Cedar", 1)]


def test_brand_lookup_orders(spark, edge_items):
    counts = views.brand_counts_per_day(edge_items)
    by_count = lookups.brand_counts_for_day(counts, "2021-05-04", lookups.BY_COUNT).orderBy("pos").collect()
    by_name = lookups.brand_counts_for_day(counts, "2021-05-04", lookups.BY_NAME).orderBy("pos").collect()
    assert [(r.pos, r.brand) for r in by_count] == [(1, "Birch"), (2, "Alder"), (3, "Cedar")]
    assert [r.brand for r in by_name] == ["Cedar", "Birch", "Alder"]
    assert lookups.brand_counts_for_day(counts, "04-05-21").count() == 0
    with pytest.raises(ValueError):
        lookups.brand_counts_for_day(counts, "")


def test_color_ranks(edge_items):
    top = views.top_items_per_color(views.color_index(edge_items))
    ranks = {}
    for r in top.orderBy("color", "pos").collect():
        ranks.setdefault(r.color, []).append(r.id)
    assert ranks["Blue"] == ["s3", "s2", "s1", "s1"]
    assert ranks["Red"] == ["s6", "s1"]
    assert ranks[" Red"] == ["s3"]
    assert ranks["blue"] == ["s4"]
    assert ranks[""] == ["s4"]
    assert ranks["Green"] == ["s8", "s7"]


def test_color_lookup_swaps_the_color(edge_items):
    top = views.top_items_per_color(views.color_index(edge_items))
    rows = lookups.items_by_color(top, "Green").orderBy("pos").collect()
    assert [(r.pos, r.id, r.color) for r in rows] == [(1, "s8", "Green"), (2, "s7", "Green")]
    assert lookups.items_by_color(top, "green").count() == 0


def test_color_json_leaves_out_nulls(spark):
    rows = listings_frame(spark, [(1, "x1", "2021-05-04T08:00:00Z", None, "Tan")])
    top = views.top_items_per_color(views.color_index(items.valid_items(rows)))
    (items_json,) = [r["items"] for r in views.color_items_json(top).collect()]
    assert json.loads(items_json) == [{"dateAdded": "2021-05-04T08:00:00Z", "id": "x1", "color": "Tan"}]


def test_rejections_and_payloads(dirty_listings):
    valid = items.valid_items(dirty_listings)
    assert sorted(r.seq for r in valid.where(F.col("seq") > 10).collect()) == [11, 19]
    reasons = {r.dateAdded: r.reason for r in items.rejected_rows(dirty_listings).collect()}
    assert reasons == {None: "no_date", "not-a-date": "bad_date", "dateAdded": "header", "10:00:00": "bad_date",
                       "May 4 2021": "bad_date", "2021-02-30T01:00:00Z": "bad_date", "": "no_date"}
    payload = valid.where(F.col("seq") == 11).first().payload
    assert payload == '{"dateAdded":"2021-05-04T13:00:00Z","id":"d1","colors":"Blue"}'


def test_brand_counts_skip_empty_brands(dirty_listings):
    counts = views.brand_counts_per_day(items.valid_items(dirty_listings))
    assert counts.where(F.col("brand").isNull() | (F.col("brand") == "")).count() == 0
