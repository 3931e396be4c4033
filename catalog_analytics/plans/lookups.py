"""The three catalog questions, answered as DataFrames.

* Which item was added last on a day?
* How many items did each brand add on a day (largest first, or by name)?
* Which are the ten newest items of a color?

Arguments are matched exactly as text (``15-02-23`` is not ``2023-02-15``;
``black`` is not ``Black``). An empty argument is an error; no match gives an
empty result. Ranked answers carry a 1-based ``pos``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.text import split_tokens
from catalog_analytics.operators.ranking import global_rank
from catalog_analytics.plans.items import ITEMS_CTE_SQL

BY_COUNT = "count"
BY_NAME = "name"


def require_argument(value: str | None, name: str) -> str:
    if value is None or value == "":
        raise ValueError(f"{name} must be a non-empty string")
    return value


def day_text_window(day: str, last_day: str | None = None) -> Column | None:
    """A scan filter on raw ``dateAdded`` text that keeps every row whose UTC day can be ``day``,
    or from ``day`` to ``last_day``.

    An accepted instant's text starts with its local date, and zone offsets
    shift it by less than a day, so only texts dated the day before, the day or
    the day after can fall on ``day``. The filter is a plain string range, which
    Parquet row-group statistics can use. None when a day is not a date. Next to
    the first and last date of the calendar that side stays open.
    """
    try:
        first, last = dt.date.fromisoformat(day), dt.date.fromisoformat(last_day or day)
    except ValueError:
        return None
    if {len(day), len(last_day or day)} != {10}:
        return None
    window = F.col("dateAdded").isNotNull()
    if first > dt.date.min:
        window = window & (F.col("dateAdded") >= (first - dt.timedelta(days=1)).isoformat())
    if last < dt.date.max - dt.timedelta(days=1):
        window = window & (F.col("dateAdded") < (last + dt.timedelta(days=2)).isoformat())
    return window


def listings_near_day(listings: DataFrame, day: str, last_day: str | None = None) -> DataFrame:
    """``listings`` cut to the rows that can be items of ``day``, or up to ``last_day`` (a pushed-down pre-filter)."""
    window = day_text_window(day, last_day)
    return listings if window is None else listings.where(window)


def listings_with_color(listings: DataFrame, color: str) -> DataFrame:
    """``listings`` cut to rows whose color list holds ``color`` exactly, before any explode."""
    return listings.where(F.array_contains(split_tokens(F.col("colors")), color))


def recent_item(latest: DataFrame, date: str) -> DataFrame:
    """The item added last on ``date`` (zero or one row)."""
    require_argument(date, "date")
    return latest.where(F.col("day") == date).select("dateAdded", "id", "brand", "colors", "payload")


def brand_counts_for_day(counts: DataFrame, date: str, order: str = BY_COUNT) -> DataFrame:
    """The brand counts of ``date`` ranked by count (then brand) or by brand name, descending."""
    require_argument(date, "date")
    day_counts = counts.where(F.col("day") == date).select("brand", "item_count")
    return rank_brands(day_counts, order)


def rank_brands(counts: DataFrame, order: str = BY_COUNT) -> DataFrame:
    """``pos, brand, item_count`` ranked descending by count then brand, or by brand alone."""
    if order == BY_COUNT:
        keys = [F.desc("item_count"), F.desc("brand")]
    elif order == BY_NAME:
        keys = [F.desc("brand")]
    else:
        raise ValueError(f"unknown order {order!r}")
    return global_rank(counts, keys).select("pos", "brand", "item_count")


def brand_counts_for_range(counts: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Brand totals over ``first_day..last_day`` (inclusive), largest first."""
    in_range = counts.where(F.col("day").between(first_day, last_day))
    totals = in_range.groupBy("brand").agg(F.sum("item_count").alias("item_count")).where(F.col("item_count") > 0)
    return rank_brands(totals, BY_COUNT)


def items_by_color(top: DataFrame, color: str) -> DataFrame:
    """The ranked members of ``color``, with the asked color in place of the color list."""
    require_argument(color, "color")
    return top.where(F.col("color") == color).select("pos", "dateAdded", "id", "brand", F.lit(color).alias("color"))


RECENT_ITEM_LOOKUP_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT dateAdded, id, brand, colors, payload FROM items WHERE day = '2023-02-15'
QUALIFY row_number() OVER (ORDER BY added_at DESC, seq) = 1
"""

BRAND_COUNTS_LOOKUP_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, encode(brand) DESC) AS INTEGER) AS pos,
       brand, count(*) AS item_count
FROM items WHERE brand <> '' AND day = '2023-02-15' GROUP BY brand
"""

BRAND_COUNTS_BY_NAME_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY encode(brand) DESC) AS INTEGER) AS pos,
       brand, count(*) AS item_count
FROM items WHERE brand <> '' AND day = '2023-02-15' GROUP BY brand
"""

BRAND_COUNTS_FOR_RANGE_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, encode(brand) DESC) AS INTEGER) AS pos,
       brand, count(*) AS item_count
FROM items WHERE brand <> '' AND day BETWEEN '2023-02-01' AND '2023-02-28' GROUP BY brand
"""

ITEMS_BY_COLOR_LOOKUP_SQL = f"""
WITH {ITEMS_CTE_SQL},
members AS (
    SELECT DISTINCT payload, epoch_s AS score, dateAdded, id, brand
    FROM (SELECT *, unnest(string_split(colors, ',')) AS color FROM items WHERE colors IS NOT NULL)
    WHERE color = 'Black'
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, encode(payload) DESC) AS INTEGER) AS pos,
       dateAdded, id, brand, 'Black' AS color
FROM members QUALIFY pos <= 10
"""
