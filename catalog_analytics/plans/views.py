"""The three catalog views and their variants, as batch DataFrames over items.

* Recent: per day, the item added last (greatest instant, first arrival on ties).
* Brand: per day and brand, the number of items (every row counts).
* Color: per color token, the distinct payloads listing it, newest first.

All are mergeable aggregates: arg-max, count and distinct top-k. Each is a
partial aggregate before its shuffle and a final one after, so a hot day,
brand or color never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.instants import epoch_seconds
from catalog_analytics.functions.text import split_tokens
from catalog_analytics.operators.argmax import arg_max, arg_min
from catalog_analytics.operators.jsonagg import json_array_per_group, json_object_per_group
from catalog_analytics.operators.topk import distinct_top_k
from catalog_analytics.plans.items import ITEMS_CTE_SQL

DEFAULT_TOP = 10

# Relative standard deviation asked of the distinct-count sketches: 1%, so an
# estimate within 5% is a five-sigma event.
SKETCH_RSD = 0.01


def latest_item_per_day(items: DataFrame, arrival: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per day, the item with the greatest ``added_at``; ties go to the first arrival.

    ``arrival`` names the columns that order arrivals (``seq`` by default).
    """
    rank = [-F.unix_micros(F.col("added_at")), *[F.col(c) for c in arrival]]
    columns = ["dateAdded", "id", "brand", "colors", "payload", "added_at", *arrival]
    return arg_min(items, ["day"], rank, list(dict.fromkeys(columns)))


def branded(items: DataFrame) -> DataFrame:
    """Items whose brand is neither null nor empty; brand text is exact."""
    return items.where(F.col("brand").isNotNull() & (F.col("brand") != ""))


def brand_counts_per_day(items: DataFrame) -> DataFrame:
    """Items per (day, brand); repeated rows and versions each count."""
    return branded(items).groupBy("day", "brand").agg(F.count(F.lit(1)).alias("item_count"))


def first_brand_count_per_day(items: DataFrame) -> DataFrame:
    """Per day, only the brand of the day's first branded item (smallest ``seq``), with its count."""
    per_brand = branded(items).groupBy("day", "brand").agg(
        F.count(F.lit(1)).alias("item_count"), F.min("seq").alias("first_seq")
    )
    return arg_max(per_brand, ["day"], [-F.col("first_seq")], ["brand", "item_count"])


def brand_count_map(counts: DataFrame) -> DataFrame:
    """Per day, the counts as one JSON object, largest count first, then brand descending."""
    return json_object_per_group(counts, ["day"], "brand", "item_count", ["item_count", "brand"], "counts")


def color_tokens(items: DataFrame) -> DataFrame:
    """One row per item and color token position (1-based); null colors give no rows."""
    exploded = items.select("seq", F.posexplode(split_tokens(F.col("colors"))).alias("_pos", "color"))
    return exploded.select("seq", (F.col("_pos") + 1).cast("int").alias("pos"), "color")


def color_members(items: DataFrame) -> DataFrame:
    """One row per item and color token with the item's payload and whole-second score; copies stay."""
    return items.select(
        F.explode(split_tokens(F.col("colors"))).alias("color"),
        "payload",
        epoch_seconds(F.col("added_at")).alias("score"),
        "dateAdded", "id", "brand",
    )


def color_index(items: DataFrame) -> DataFrame:
    """The full color view: every distinct (color, payload) with its whole-second score.

    Exact copies and a token repeated in one list collapse; versions of one id
    (different payloads) stay apart. The distinct runs as a partial aggregate
    before the shuffle, so copies of a row collapse on their map task.
    """
    return color_members(items).distinct()


def top_items_per_color(members: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Per color, distinct members ranked newest first (score, then payload bytes, descending); ranks 1..k."""
    return distinct_top_k(members, ["color"], [F.desc("score"), F.desc("payload")], k)


def color_items_json(top: DataFrame) -> DataFrame:
    """Per color, its ranked members as the JSON array the color lookup returns."""
    element = F.struct("dateAdded", "id", "brand", "color")
    return json_array_per_group(top, ["color"], "pos", element, "items")


def color_member_counts(index: DataFrame) -> DataFrame:
    """Per color: number of distinct payloads, newest and oldest score."""
    return index.groupBy("color").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.max("score").alias("newest_score"),
        F.min("score").alias("oldest_score"),
    )


def approx_color_member_counts(items: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per color, a HyperLogLog++ estimate of its distinct payloads.

    No distinct shuffle: sketches merge map-side, and a repeated payload never
    raises an estimate.
    """
    tokens = items.select(F.explode(split_tokens(F.col("colors"))).alias("color"), "payload")
    return tokens.groupBy("color").agg(
        F.approx_count_distinct("payload", rsd).cast("double").alias("member_count_estimate")
    )


LATEST_ITEM_PER_DAY_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT day, dateAdded, id, brand, colors FROM items
QUALIFY row_number() OVER (PARTITION BY day ORDER BY added_at DESC, seq) = 1
"""

BRAND_COUNTS_PER_DAY_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT day, brand, count(*) AS item_count FROM items WHERE brand <> '' GROUP BY day, brand
"""

FIRST_BRAND_COUNT_PER_DAY_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT day, brand, count(*) AS item_count FROM items WHERE brand <> '' GROUP BY day, brand
QUALIFY row_number() OVER (PARTITION BY day ORDER BY min(seq)) = 1
"""

COLOR_TOKENS_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT seq, CAST(generate_subscripts(string_split(colors, ','), 1) AS INTEGER) AS pos,
       unnest(string_split(colors, ',')) AS color
FROM items WHERE colors IS NOT NULL
"""

COLOR_INDEX_CTE_SQL = """
color_index AS (
    SELECT DISTINCT color, payload, epoch_s AS score, dateAdded, id, brand
    FROM (SELECT *, unnest(string_split(colors, ',')) AS color FROM items WHERE colors IS NOT NULL)
)"""

COLOR_INDEX_SQL = f"""
WITH {ITEMS_CTE_SQL}, {COLOR_INDEX_CTE_SQL}
SELECT color, payload, score, dateAdded, id, brand FROM color_index
"""

TOP_ITEMS_PER_COLOR_SQL = f"""
WITH {ITEMS_CTE_SQL}, {COLOR_INDEX_CTE_SQL}
SELECT color,
       CAST(row_number() OVER (PARTITION BY color ORDER BY score DESC, encode(payload) DESC) AS INTEGER) AS pos,
       dateAdded, id, brand
FROM color_index QUALIFY pos <= 10
"""

COLOR_MEMBER_COUNTS_SQL = f"""
WITH {ITEMS_CTE_SQL}, {COLOR_INDEX_CTE_SQL}
SELECT color, count(*) AS member_count, max(score) AS newest_score, min(score) AS oldest_score
FROM color_index GROUP BY color
"""
