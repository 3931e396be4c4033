"""Streaming ingestion of catalog CSV files with a quarantine for unusable dates.

The watched folder is read as a file stream with the fixed eight-column
schema. Each micro-batch splits its records in one pass into accepted records
(with their UTC day) and rejected ones (with the reason), and writes both into
batch-folder tables. A replayed batch rewrites its own folders and an
unfinished one stays invisible, so across stops, restarts and failures every
record lands exactly once in one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.functions.instants import accepted_instant, rejection_reason, utc_day
from catalog_analytics.sources.csv_files import stream_catalog_csv
from catalog_analytics.streaming import batches

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

ACCEPTED_SCHEMA = (
    "file_name string, line_no int, day string, id string, dateAdded string, brand string, colors string"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, dateAdded string, reason string"


def _checkpoint(root: str) -> str:
    return f"{root}/checkpoints/csv-ingest"


def _table(root: str, name: str) -> str:
    return f"{root}/tables/{name}"


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records (with ``day``) and rejected records (with ``reason``)."""
    flagged = records.withColumn("_reason", rejection_reason(F.col("dateAdded")))
    accepted = flagged.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", utc_day(accepted_instant(F.col("dateAdded"))).alias("day"),
        "id", "dateAdded", "brand", "colors",
    )
    rejected = flagged.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "dateAdded", F.col("_reason").alias("reason")
    )
    return accepted, rejected


def start_csv_ingest(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start ingesting the CSV files of ``folder``; tables and checkpoint live under ``root``."""
    records = stream_catalog_csv(spark, folder, max_files_per_trigger)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            accepted, rejected = split_records(batch_df)
            batches.write_batch(accepted, _table(root, ACCEPTED), batch_id)
            batches.write_batch(rejected, _table(root, QUARANTINE), batch_id)
        finally:
            batch_df.unpersist()

    writer = records.writeStream.option("checkpointLocation", _checkpoint(root)).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _identity(df: DataFrame) -> DataFrame:
    return df


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_folded(spark, _table(root, ACCEPTED), _checkpoint(root), _identity, ACCEPTED_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_folded(spark, _table(root, QUARANTINE), _checkpoint(root), _identity, QUARANTINE_SCHEMA)


def compact(spark: SparkSession, root: str) -> None:
    """Put the batches of both tables into one snapshot each, so that reading does not slow down with their number."""
    for name, schema in ((ACCEPTED, ACCEPTED_SCHEMA), (QUARANTINE, QUARANTINE_SCHEMA)):
        batches.compact(spark, _table(root, name), _checkpoint(root), _identity, schema)
