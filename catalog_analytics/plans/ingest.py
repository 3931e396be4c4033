"""Batch ingestion of catalog CSV folders: records, quarantine and the whole pipeline.

The whole project in one batch job reads raw CSV files, sets aside records
whose date cannot be used, and builds the three views as store entries. The
accepted records stand in for listings; their arrival order is the file name,
then the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.plans import items as items_plan
from catalog_analytics.plans import store, views
from catalog_analytics.sources.csv_files import read_catalog_csv
from catalog_analytics.streaming.ingest import split_records

ARRIVAL = ("file_name", "line_no")


def quarantine_records(records: DataFrame) -> DataFrame:
    """Rejected records: ``file_name, line_no, dateAdded, reason``."""
    return split_records(records)[1]


def record_items(records: DataFrame) -> DataFrame:
    """Items of CSV records, ordered by ``file_name`` then ``line_no``."""
    as_listings = records.withColumn("seq", F.lit(None).cast("long"))
    return items_plan.valid_items(as_listings, keep=ARRIVAL)


def store_entries_from_records(records: DataFrame) -> DataFrame:
    """The three views of CSV records as store entries."""
    record_items_df = record_items(records)
    latest = views.latest_item_per_day(record_items_df, arrival=ARRIVAL)
    count_map = views.brand_count_map(views.brand_counts_per_day(record_items_df))
    return store.store_entries(latest, count_map, views.color_index(record_items_df))


def csv_quarantine_job(spark: SparkSession, csv_folder: str, quarantine_table: str) -> DataFrame:
    """Write the rejected records of a CSV folder to ``quarantine_table`` and return it."""
    quarantine_records(read_catalog_csv(spark, csv_folder)).write.mode("overwrite").parquet(quarantine_table)
    return spark.read.parquet(quarantine_table)


def views_end_to_end_job(spark: SparkSession, csv_folder: str, quarantine_table: str, store_table: str) -> DataFrame:
    """CSV folder in; quarantine table and store-entry table out; returns the store entries."""
    records = read_catalog_csv(spark, csv_folder)
    quarantine_records(records).write.mode("overwrite").parquet(quarantine_table)
    store_entries_from_records(records).sortWithinPartitions("store_key").write.mode("overwrite").parquet(store_table)
    return spark.read.parquet(store_table)
