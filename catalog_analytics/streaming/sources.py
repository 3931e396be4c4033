"""Streaming inputs: listings dropped into a folder as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.sources.schemas import LISTINGS_SCHEMA


def stream_listings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listings files as they arrive in ``folder``, with the fixed listings schema."""
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
