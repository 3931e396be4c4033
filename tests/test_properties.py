"""Properties that hold whatever the data: doubling, round trips, estimates, distributed scans."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from catalog_analytics.operators.prefix import running_max_before
from catalog_analytics.operators.ranking import global_rank
from catalog_analytics.plans import items, views
from catalog_analytics.sources.tables import read_table
from tests.conftest import collect_rows


def _doubled(spark, sf):
    listings = read_table(spark, sf, "listings")
    return items.valid_items(listings.unionByName(listings))


def test_doubling_doubles_counts_and_keeps_the_other_views(spark, sf001):
    once = items.valid_items(read_table(spark, sf001, "listings"))
    twice = _doubled(spark, sf001)
    single = {(r.day, r.brand): r.item_count for r in views.brand_counts_per_day(once).collect()}
    double = {(r.day, r.brand): r.item_count for r in views.brand_counts_per_day(twice).collect()}
    assert double == {key: 2 * n for key, n in single.items()}
    top_once = views.top_items_per_color(views.color_index(once))
    top_twice = views.top_items_per_color(views.color_index(twice))
    assert collect_rows(top_once) == collect_rows(top_twice)


def test_repartitioning_changes_nothing(spark, sf001):
    listings = read_table(spark, sf001, "listings")
    base = views.latest_item_per_day(items.valid_items(listings)).drop("added_at")
    shuffled = views.latest_item_per_day(items.valid_items(listings.repartition(13, "id"))).drop("added_at")
    assert collect_rows(base) == collect_rows(shuffled)


def test_running_max_matches_a_plain_scan(spark):
    rows = [(s, f"2021-05-{(s * 7919) % 28 + 1:02d}") for s in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "seq long, day string")
    got = running_max_before(df, "seq", "day", "before", blocks=7).toPandas().sort_values("seq")
    expected = pd.Series([r[1] for r in rows]).cummax().shift(1)
    assert list(got["before"].iloc[1:]) == list(expected.iloc[1:])
    assert got["before"].iloc[0] is None


def test_global_rank_is_a_total_order(spark):
    rows = [(f"b{i % 37}", (i * 31) % 17) for i in range(500)]
    df = spark.createDataFrame(rows, "brand string, n long").groupBy("brand").agg(F.sum("n").alias("item_count"))
    ranked = global_rank(df.repartition(5), [F.desc("item_count"), F.desc("brand")]).toPandas()
    expected = ranked.sort_values(["item_count", "brand"], ascending=False)
    assert list(ranked.sort_values("pos")["brand"]) == list(expected["brand"])
    assert sorted(ranked["pos"]) == list(range(1, len(ranked) + 1))
