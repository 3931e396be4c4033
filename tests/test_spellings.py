"""Merging spellings in the store, and the cut of its files by key."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from catalog_analytics import queries
from catalog_analytics.plans import store
from catalog_analytics.plans.spellings import merge_spellings

STORE = "store_key string, kind string, member string, score double, value string"


def entries(table):
    """Store rows by key and member; brand counts as objects."""
    rows = table.collect()
    found = {(r.store_key, r.member): (r.kind, r.score, json.loads(r.value) if r.store_key.startswith("event:Brand:20") else r.value) for r in rows}
    assert len(found) == len(rows)
    return found


def test_merged_colors_and_brands(spark):
    color = lambda name, member, score: (f"event:Color:{name}", "zset", member, score, None)
    text = lambda key, value: (key, "string", None, None, value)
    rows = [
        color("Blue", "m1", 1.0), color("Blue", "m2", 2.0), color(" blue", "m2", 2.0), color("BLUE ", "m3", 3.0),
        color("red", "m1", 1.0), color("Red", "m4", 4.0), color("", "m1", 1.0), color(" ", "m1", 1.0),
        text("event:Brand:2021-05-04", '{"Elm": 2, "elm": 1, "Oak": 7}'), text("event:Brand:2021-05-05", '{"elm ": 1, "ELM":2}'),
        text("event:Brand:2021-05-06", '{"elm": 2}'), text("event:Brand:empty", "{}"), text("event:Brand:odd", "no counts"),
        text("event:Recent:2021-05-04", '{"id":"a"}'), text("lock", None),
    ]
    merged = merge_spellings(spark.createDataFrame(rows, STORE))
    expected = {r[0::2][:2]: (r[1], r[3], r[4]) for r in rows if not r[0].startswith(("event:Brand:20", "event:Color"))}
    for name, member, score in [("Blue", "m1", 1.0), ("Blue", "m2", 2.0), ("Blue", "m3", 3.0), ("red", "m1", 1.0), ("red", "m4", 4.0), ("", "m1", 1.0), (" ", "m1", 1.0)]:
        expected[f"event:Color:{name}", member] = ("zset", score, None)
    # "elm" has three items over all days, more than "Elm" or "ELM".
    for day, counts in [("04", {"elm": 3, "Oak": 7}), ("05", {"elm": 3}), ("06", {"elm": 2})]:
        expected[f"event:Brand:2021-05-{day}", None] = ("string", None, counts)
    assert entries(merged) == expected
    assert entries(merge_spellings(merged)) == expected


def test_merged_store_of_the_listings(spark, sf001):
    merged = queries.merge_spellings(spark, sf001).persist()
    total = lambda table: {r.day: r.n for r in store.brand_counts_from_store(table).groupBy("day").agg(F.sum("item_count").alias("n")).collect()}
    before = queries.kv_export(spark, sf001)
    assert total(merged) == total(before)
    assert merged.where("kind = 'zset'").select("member").distinct().count() == before.where("kind = 'zset'").select("member").distinct().count()
    assert entries(merge_spellings(merged)) == entries(merged)
    colors = merged.where("kind = 'zset'").select("store_key").distinct()
    norms = colors.select(F.expr("lower(trim(substring(store_key, 13)))").alias("norm")).where("norm != ''")
    assert norms.distinct().count() == norms.count()


def test_files_hold_ranges_of_keys(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = tempfile.mkdtemp(prefix="ranges-test-")
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 101).cast("string")))
    try:
        store.clustered(spark.range(20_000).select(key.alias("store_key"), F.col("id").cast("string").alias("member"))).write.parquet(f"{folder}/store")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    placed = spark.read.parquet(f"{folder}/store").select("store_key", F.input_file_name().alias("file")).distinct()
    files = {r.store_key: r["count"] for r in placed.groupBy("store_key").count().collect()}
    assert files["hot"] > 1
    assert sum(n > 1 for n in files.values()) <= 8  # a key is cut only where one file ends
