"""Small hand-made catalog rows with the hard cases: ties, copies, late rows, offsets, odd tokens.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.sources.schemas import LISTINGS_SCHEMA

# (seq, id, dateAdded, brand, colors); seq is the arrival order.
EDGE_ROWS = [
    (1, "s1", "2021-05-04T08:00:00Z", "Alder", "Blue,Red"),
    (2, "s2", "2021-05-04T12:00:00Z", "Birch", "Blue"),
    (3, "s3", "2021-05-04T12:00:00Z", "Birch", "Blue, Red"),
    (4, "s3", "2021-05-04T12:00:00Z", "Birch", "Blue, Red"),
    (5, "s4", "2021-05-04T06:00:00Z", "Alder", "blue,"),
    (6, "s5", "2021-05-04T07:00:00Z", "Cedar", None),
    (7, "s6", "2021-05-04T23:30:00-02:00", "Cedar", "Red,Red"),
    (8, "s1", "2021-05-03T09:00:00Z", "Alder", "Blue"),
    (9, "s7", "2021-05-06T10:00:00.900Z", "Alder", "Green"),
    (10, "s8", "2021-05-06T10:00:00Z", "Alder", "Green"),
]

# Rows that are not items, or are items with an odd brand.
DIRTY_ROWS = [
    (11, "d1", "2021-05-04T13:00:00Z", None, "Blue"),
    (12, "d2", None, "Alder", "Blue"),
    (13, "d3", "not-a-date", "Alder", "Blue"),
    (14, "dateAdded", "dateAdded", "brand", "colors"),
    (15, "d4", "10:00:00", "Alder", "Blue"),
    (16, "d5", "May 4 2021", "Alder", "Blue"),
    (17, "d6", "2021-02-30T01:00:00Z", "Alder", "Blue"),
    (18, "d7", "", "Alder", "Blue"),
    (19, "d8", "2021-05-04T03:00:00Z", "", "Blue"),
]

INGESTED = dt.datetime(2021, 5, 7, tzinfo=dt.timezone.utc)


def listings_frame(spark: SparkSession, rows) -> DataFrame:
    full = [
        (seq, item_id, added, None, None, brand, None, None, colors, f"feed-{seq % 2}.csv", INGESTED)
        for seq, item_id, added, brand, colors in rows
    ]
    return spark.createDataFrame(full, LISTINGS_SCHEMA)
