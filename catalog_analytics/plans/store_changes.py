"""What each day's deliveries change in the store.

A log of these changes, partitioned by the day of delivery, brings a serving store up to
date by setting a few entries instead of writing it anew. All days are worked out in one
pass: each view is first reduced to one row per key and day of delivery, and only those
rows are compared over time.

The log grows by one folder per run, ``through=<yyyymmdd>/batch_day=<day>/``, which holds the
days since the run before. Folders count once they are complete and are never written again,
so a stopped or repeated run changes nothing for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.instants import epoch_seconds, utc_day
from catalog_analytics.functions.text import split_tokens
from catalog_analytics.operators.argmax import arg_max
from catalog_analytics.operators.jsonagg import json_object_per_group
from catalog_analytics.plans.views import branded
from catalog_analytics.sources.folders import child_names, is_complete, numbers
from catalog_analytics.sources.schemas import BRAND_KEY_PREFIX, COLOR_KEY_PREFIX, RECENT_KEY_PREFIX, STORE_COLUMNS

BATCH = "batch_day"
RUN_PREFIX = "through="
LOG_SCHEMA = f"{BATCH} string, store_key string, kind string, member string, score double, value string"


def _strings(rows: DataFrame, prefix: str, value: str) -> DataFrame:
    return rows.select(
        BATCH, F.concat(F.lit(prefix), "day").alias("store_key"), F.lit("string").alias("kind"),
        F.lit(None).cast("string").alias("member"), F.lit(None).cast("double").alias("score"), F.col(value).alias("value"),
    )


def _recent(items: DataFrame) -> DataFrame:
    received = arg_max(items, ["day", BATCH], [F.col("added_at"), -F.col("seq")], ["added_at", "seq", "payload"])
    by_batch = Window.partitionBy("day").orderBy(BATCH)
    latest = F.max(F.struct("added_at", -F.col("seq"), "payload")).over(by_batch)["payload"]
    stored = received.select("day", BATCH, latest.alias("latest"))
    changed = stored.withColumn("before", F.lag("latest").over(by_batch)).where(~F.col("latest").eqNullSafe(F.col("before")))
    return _strings(changed, RECENT_KEY_PREFIX, "latest")


def _brands(items: DataFrame) -> DataFrame:
    received = branded(items).groupBy("day", BATCH, "brand").agg(F.count(F.lit(1)).alias("n"))
    by_batch = Window.partitionBy("day", "brand").orderBy(BATCH)
    totals = received.select("day", "brand", F.col(BATCH).alias("since"), F.lead(BATCH).over(by_batch).alias("until"), F.sum("n").over(by_batch).alias("item_count"))
    batches = received.select("day", BATCH).distinct()
    # A changed day is written with all its brands, so this join makes no more rows than the entries hold.
    held = totals.join(batches, "day").where((F.col(BATCH) >= F.col("since")) & (F.col("until").isNull() | (F.col(BATCH) < F.col("until"))))
    return _strings(json_object_per_group(held, ["day", BATCH], "brand", "item_count", ["item_count", "brand"], "counts"), BRAND_KEY_PREFIX, "counts")


def _colors(items: DataFrame) -> DataFrame:
    members = items.select(F.explode(split_tokens(F.col("colors"))).alias("color"), "payload", epoch_seconds(F.col("added_at")).alias("score"), BATCH)
    # A payload holds its date, so a member never changes its score.
    first = members.groupBy("color", "payload", "score").agg(F.min(BATCH).alias(BATCH))
    return first.select(
        BATCH, F.concat(F.lit(COLOR_KEY_PREFIX), "color").alias("store_key"), F.lit("zset").alias("kind"),
        F.col("payload").alias("member"), F.col("score").cast("double").alias("score"), F.lit(None).cast("string").alias("value"),
    )


def changes_per_day(items: DataFrame) -> DataFrame:
    """Entries that are new or differ after each day's deliveries: ``batch_day`` and the columns of the store.

    ``batch_day`` is the UTC day of ``ingested_at``, which ``items`` also hold.
    """
    received = items.withColumn(BATCH, utc_day(F.col("ingested_at")))
    return _recent(received).unionByName(_brands(received)).unionByName(_colors(received))


def _complete_runs(spark: SparkSession, folder: str) -> list[int]:
    return [n for n in numbers(child_names(spark, folder), RUN_PREFIX) if is_complete(spark, f"{folder}/{RUN_PREFIX}{n}")]


def extend_log(items: DataFrame, folder: str) -> DataFrame:
    """Add the changes of all days after the last one in the log; returns the log.

    Days must have been received in full: what arrives for a day already in the log is not looked at.
    """
    spark = items.sparkSession
    last_run = max(_complete_runs(spark, folder), default=0)
    received = F.date_format(utc_day(F.col("ingested_at")).cast("date"), "yyyyMMdd").cast("int")
    newest = items.agg(F.max(received)).first()[0] or 0
    if newest > last_run:
        changes = changes_per_day(items).where(F.date_format(F.col(BATCH).cast("date"), "yyyyMMdd").cast("int") > last_run)
        by_day = changes.repartitionByRange(BATCH, "store_key", "member").sortWithinPartitions(BATCH, "store_key", "member")
        by_day.write.mode("overwrite").partitionBy(BATCH).parquet(f"{folder}/{RUN_PREFIX}{newest}")
    return read_log(spark, folder)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The changes of all days in the log."""
    paths = [f"{folder}/{RUN_PREFIX}{n}" for n in _complete_runs(spark, folder)]
    log = spark.read.schema(LOG_SCHEMA).option("basePath", folder).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)
    return log.select(BATCH, *STORE_COLUMNS)


def store_after(changes: DataFrame, day: str | None = None) -> DataFrame:
    """The whole store after the deliveries of ``day`` (by default of the last one), from the log of changes."""
    seen = changes if day is None else changes.where(F.col(BATCH) <= day)
    return arg_max(seen, ["store_key", "member"], [F.col(BATCH)], ["kind", "score", "value"]).select(*STORE_COLUMNS)
