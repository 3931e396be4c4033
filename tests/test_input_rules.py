"""Input that looks valid at first sight. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalog_analytics.functions.instants import is_accepted_instant
from catalog_analytics.functions.payload import decode_payload
from catalog_analytics.operators.topk import distinct_top_k
from catalog_analytics.plans.lookups import listings_near_day


def test_a_line_break_after_an_instant_is_refused(spark):
    rows = spark.createDataFrame([("2023-02-15T10:00:00Z",), ("2023-02-15T10:00:00Z\n",)], "t string")
    assert [r.ok for r in rows.select(is_accepted_instant(F.col("t")).alias("ok")).collect()] == [True, False]


def test_only_whole_json_objects_decode(spark):
    good = ['{"id":"a"}', ' {"id":"a","id2":[1]} ', '{"id":"a","x":{"y":1}}']
    bad = ['{"id":"a"} junk', '{"id":"a"}}', "{'id':'a'}", '{"id":"a"},{"id":"b"}', "null", "1", "[]", "", '{"id":"a"', None]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "n int, value string")
    found = [r.p for r in rows.select("n", decode_payload(F.col("value")).alias("p")).orderBy("n").collect()]
    assert [p and p.id for p in found] == ["a"] * len(good) + [None] * len(bad)


@pytest.mark.parametrize("day, rows", [("9999-12-31", 1), ("9999-12-30", 1), ("0001-01-01", 1), ("2023-02-15", 0)])
def test_first_and_last_days_of_the_calendar(spark, day, rows):
    listings = spark.createDataFrame([("9999-12-31T00:00:00Z",), ("0001-01-01T00:00:00Z",), (None,)], "dateAdded string")
    assert listings_near_day(listings, day).count() == rows


def test_copies_of_the_newest_row_do_not_crowd_out_others(spark):
    rows = spark.createDataFrame([("k", 9)] * 50 + [("k", n) for n in range(9)], "key string, score int")
    top = distinct_top_k(rows, ["key"], [F.desc("score")], 3)
    assert sorted((r.pos, r.score) for r in top.collect()) == [(1, 9), (2, 8), (3, 7)]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
