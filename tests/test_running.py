"""Running sums within keys of any size, and the runs of errors found with them."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from catalog_analytics import queries
from catalog_analytics.operators.running import running_sum
from catalog_analytics.operators.topk import top_k


def test_sums_of_one_large_key(spark):
    # Four fifths of the rows have no key, so they lie in several ranges.
    rows = spark.range(5000).select(F.when(F.col("id") % 5 == 0, F.col("id") % 7).alias("key"), ((F.col("id") * 37) % 5000).alias("at"), "id")
    summed = running_sum(rows, ["key"], [F.desc("at")], F.col("id"), "total")
    got = {r.id: r.total for r in summed.collect()}
    expected, totals = {}, {}
    for r in sorted(rows.collect(), key=lambda r: -r["at"]):
        totals[r.key] = totals.get(r.key, 0) + r.id
        expected[r.id] = totals[r.key]
    assert got == expected


def test_a_large_key_is_ranked_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = top_k(spark.range(20_000).withColumn("key", F.lit("hot")), ["key"], [F.desc("id")], None)
        rows = ranked.select("id", "pos", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.pos for r in rows) == list(range(1, 20_001)) and all(r.id + r.pos == 20_000 for r in rows)
    assert len({r.task for r in rows}) > 1


def runs_of_errors(rows):
    """Brute force over ``(client, request_id, requested_at, status)``."""
    found = set()
    for client, asked in groupby(sorted(rows, key=lambda r: (r[0] or "", r[0] is None, r[1])), key=lambda r: r[0]):
        for failed, run in groupby(asked, key=lambda r: r[3] != 200):
            run = list(run)
            if failed:
                found.add((client, run[0][1], run[-1][1], run[0][2], run[-1][2], len(run)))
    return found
