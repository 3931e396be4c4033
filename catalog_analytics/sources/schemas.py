"""Schemas of the catalog inputs, topic records and the key-value store layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight CSV columns, bound by position.
CSV_COLUMNS = ("id", "dateAdded", "dateUpdated", "asins", "brand", "categories", "primaryCategories", "colors")

CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CSV_COLUMNS])

# A catalog listing as stored after ingestion: the CSV columns plus arrival data.
LISTINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + list(CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# A topic record, in the layout of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One key-value store entry: a string key or one member of a sorted set.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_key", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

STORE_COLUMNS = tuple(field.name for field in STORE_SCHEMA.fields)

# Store key prefixes of the three views.
RECENT_KEY_PREFIX = "event:Recent:"
BRAND_KEY_PREFIX = "event:Brand:"
COLOR_KEY_PREFIX = "event:Color:"

# Topic names of the two producers.
DAY_TOPIC = "timestamp"
INSTANT_TOPIC = "colors"
