"""The key-value store layout of the views, and reading and merging store dumps.

Entries are rows ``store_key, kind, member, score, value``:

* ``event:Recent:<day>`` (``string``): the payload of the day's latest item.
* ``event:Brand:<day>`` (``string``): a JSON object of brand to item count.
* ``event:Color:<token>`` (``zset``): one row per member payload, scored by
  the whole epoch seconds of its instant.

A dump of a live store reads back into the views, and :func:`upsert_store`
merges new listings into a dump without joins: every rule is an aggregate
over the union of old and new entries, keyed by store key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.instants import accepted_instant
from catalog_analytics.functions.payload import PAYLOAD_FIELDS, decode_payload
from catalog_analytics.functions.text import split_tokens
from catalog_analytics.operators.argmax import arg_max
from catalog_analytics.operators.topk import top_k
from catalog_analytics.plans.api import BRANDS_PATH, COLOR_PATH, RECENT_PATH, answer_table
from catalog_analytics.plans.items import ITEMS_CTE_SQL
from catalog_analytics.plans.views import (
    DEFAULT_TOP,
    brand_count_map,
    brand_counts_per_day,
    color_index,
    color_items_json,
    latest_item_per_day,
)
from catalog_analytics.sources.schemas import (
    BRAND_KEY_PREFIX,
    COLOR_KEY_PREFIX,
    RECENT_KEY_PREFIX,
    STORE_COLUMNS,
)

def _null_text():
    return F.lit(None).cast("string")


def _null_score():
    return F.lit(None).cast("double")


_BRAND_COUNTS_TYPE = "map<string,bigint>"


def recent_entries(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.concat(F.lit(RECENT_KEY_PREFIX), "day").alias("store_key"), F.lit("string").alias("kind"),
        _null_text().alias("member"), _null_score().alias("score"), F.col("payload").alias("value"),
    )


def brand_entries(count_map: DataFrame) -> DataFrame:
    return count_map.select(
        F.concat(F.lit(BRAND_KEY_PREFIX), "day").alias("store_key"), F.lit("string").alias("kind"),
        _null_text().alias("member"), _null_score().alias("score"), F.col("counts").alias("value"),
    )


def color_entries(members: DataFrame) -> DataFrame:
    return members.select(
        F.concat(F.lit(COLOR_KEY_PREFIX), "color").alias("store_key"), F.lit("zset").alias("kind"),
        F.col("payload").alias("member"), F.col("score").cast("double").alias("score"), _null_text().alias("value"),
    )


def store_entries(latest: DataFrame, count_map: DataFrame, members: DataFrame) -> DataFrame:
    """All three views as store entries."""
    return recent_entries(latest).unionByName(brand_entries(count_map)).unionByName(color_entries(members))


def clustered(entries: DataFrame) -> DataFrame:
    """``entries`` cut into ranges of key and member, for writing.

    Each file then holds its own range of keys, so a lookup reads only the files of its key,
    and a color with very many members lies in several files.
    """
    return entries.repartitionByRange("store_key", "member").sortWithinPartitions("store_key", "member")


def _with_prefix(store: DataFrame, kind: str, prefix: str) -> DataFrame:
    # startsWith is pushed into the Parquet scan.
    return store.where((F.col("kind") == kind) & F.col("store_key").startswith(prefix)).withColumn(
        "_rest", F.substr(F.col("store_key"), F.lit(len(prefix) + 1))
    )


def recent_from_store(store: DataFrame) -> DataFrame:
    """Recent-item entries as rows: day and the payload fields (null when absent)."""
    entries = _with_prefix(store, "string", RECENT_KEY_PREFIX)
    return entries.select(F.col("_rest").alias("day"), decode_payload(F.col("value")).alias("_p")).select(
        "day", *[F.col(f"_p.{name}").alias(name) for name in PAYLOAD_FIELDS]
    )


def brand_counts_from_store(store: DataFrame) -> DataFrame:
    """Brand-count entries as one row per day and brand."""
    entries = _with_prefix(store, "string", BRAND_KEY_PREFIX)
    counts = entries.select(F.col("_rest").alias("day"), F.from_json("value", _BRAND_COUNTS_TYPE).alias("_m"))
    return counts.select("day", F.explode("_m").alias("brand", "item_count"))


def top_items_from_store(store: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """The ``k`` best members of every color sorted set: score, then member bytes, descending."""
    members = _with_prefix(store, "zset", COLOR_KEY_PREFIX).select(
        F.col("_rest").alias("color"), "member", "score"
    )
    ranked = top_k(members, ["color"], [F.desc("score"), F.desc("member")], k)
    return ranked.select("color", "pos", decode_payload(F.col("member")).alias("_p")).select(
        "color", "pos", *[F.col(f"_p.{name}").alias(name) for name in ("dateAdded", "id", "brand")]
    )


def stale_keys(store: DataFrame, items: DataFrame) -> DataFrame:
    """View keys of the store whose day or color no item has, with their number of entries."""
    day_keys = items.select(F.explode(F.array(*[F.concat(F.lit(p), "day") for p in (RECENT_KEY_PREFIX, BRAND_KEY_PREFIX)])).alias("store_key"))
    color_keys = items.select(F.explode(split_tokens(F.col("colors"))).alias("_color")).select(
        F.concat(F.lit(COLOR_KEY_PREFIX), "_color").alias("store_key")
    )
    key = F.col("store_key")
    is_view = key.startswith(RECENT_KEY_PREFIX) | key.startswith(BRAND_KEY_PREFIX) | key.startswith(COLOR_KEY_PREFIX)
    counted = store.where(is_view).groupBy("store_key").agg(F.count(F.lit(1)).alias("entry_count"))
    return counted.join(day_keys.union(color_keys).distinct(), "store_key", "left_anti")


def answers_from_store(store: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The JSON answer of every day and color in the store: ``endpoint, argument, body``.

    Keys with only null values or members have no answer. Of repeated entries one counts.
    """

    def values(prefix: str) -> DataFrame:
        entries = _with_prefix(store, "string", prefix).where(F.col("value").isNotNull())
        return entries.groupBy(F.col("_rest").alias("day")).agg(F.max("value").alias("value"))

    by_count = F.sort_array(
        F.transform(F.map_entries(F.from_json("value", _BRAND_COUNTS_TYPE)), lambda e: F.struct(e["value"], e["key"])), asc=False
    )
    counts = F.to_json(F.map_from_entries(F.transform(by_count, lambda e: F.struct(e["key"], e["value"]))))
    members = store.where(F.col("member").isNotNull()).groupBy("kind", "store_key", "member").agg(F.max("score").alias("score"))
    return answer_table(
        values(RECENT_KEY_PREFIX).withColumnRenamed("value", "payload"),
        values(BRAND_KEY_PREFIX).select("day", counts.alias("counts")),
        color_items_json(top_items_from_store(members, k)),
    )


def stored_answer(store: DataFrame, endpoint: str, argument: str) -> DataFrame:
    """The answer to one question, reading only the entries of its own key (zero or one row)."""
    prefix = {RECENT_PATH: RECENT_KEY_PREFIX, BRANDS_PATH: BRAND_KEY_PREFIX, COLOR_PATH: COLOR_KEY_PREFIX}[endpoint]
    return answers_from_store(store.where(F.col("store_key") == prefix + argument))


def upsert_store(store: DataFrame, latest: DataFrame, counts: DataFrame, members: DataFrame) -> DataFrame:
    """The store after merging new view rows into it.

    * Recent: the stored payload stays unless the new winner is strictly later
      than the stored payload's instant (a stored payload without a usable
      instant stays).
    * Brand: counts of a brand on both sides add up; entries of keys that get
      nothing new pass through as they are.
    * Color: the union of members; a member on both sides keeps the greater score.
    * Every other entry passes through unchanged.
    """
    is_recent = (F.col("kind") == "string") & F.col("store_key").startswith(RECENT_KEY_PREFIX)
    is_brand = (F.col("kind") == "string") & F.col("store_key").startswith(BRAND_KEY_PREFIX)
    is_color = (F.col("kind") == "zset") & F.col("store_key").startswith(COLOR_KEY_PREFIX)

    others = store.where(~(is_recent | is_brand | is_color))

    # Recent: the old entry wins ties and whenever its instant is unusable.
    old_recent = store.where(is_recent).select(
        "store_key", "value",
        F.coalesce(accepted_instant(F.get_json_object("value", "$.dateAdded")),
                   F.lit("9999-12-31 23:59:59.999999").cast("timestamp")).alias("_at"),
        F.lit(1).alias("_old"),
    )
    new_recent = latest.select(
        F.concat(F.lit(RECENT_KEY_PREFIX), "day").alias("store_key"), F.col("payload").alias("value"),
        F.col("added_at").alias("_at"), F.lit(0).alias("_old"),
    )
    recent = arg_max(old_recent.unionByName(new_recent), ["store_key"], [F.col("_at"), F.col("_old")], ["value"])

    # Brand: sum per (key, brand); the old text, once per key, is for keys with nothing new.
    old_brand = store.where(is_brand).select("store_key", "value")
    old_counts = old_brand.select(
        "store_key", F.explode(F.from_json("value", _BRAND_COUNTS_TYPE)).alias("brand", "item_count"), F.lit(False).alias("_new")
    )
    new_counts = counts.select(
        F.concat(F.lit(BRAND_KEY_PREFIX), "day").alias("store_key"), "brand", "item_count", F.lit(True).alias("_new")
    )
    summed = old_counts.unionByName(new_counts).groupBy("store_key", "brand").agg(
        F.sum("item_count").alias("item_count"), F.max("_new").alias("_new")
    )
    entries = summed.select("store_key", F.struct("item_count", "brand").alias("_entry"), "_new", _null_text().alias("_old_value"))
    old_texts = old_brand.select("store_key", F.lit(None).alias("_entry"), F.lit(False).alias("_new"), F.col("value").alias("_old_value"))
    per_key = entries.unionByName(old_texts).groupBy("store_key").agg(
        F.sort_array(F.collect_list("_entry"), asc=False).alias("_entries"),
        F.max("_new").alias("_new"), F.max("_old_value").alias("_old_value"),
    )
    merged = F.to_json(F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["brand"], e["item_count"]))))
    brand = per_key.select("store_key", F.when(F.col("_new"), merged).otherwise(F.col("_old_value")).alias("value"))

    # Color: union of members, greatest score.
    color = store.where(is_color).select("store_key", "member", "score").unionByName(
        color_entries(members).select("store_key", "member", "score")
    ).groupBy("store_key", "member").agg(F.max("score").alias("score"))

    return (
        others.select(*STORE_COLUMNS)
        .unionByName(recent.select("store_key", F.lit("string").alias("kind"), _null_text().alias("member"),
                                   _null_score().alias("score"), "value"))
        .unionByName(brand.select("store_key", F.lit("string").alias("kind"), _null_text().alias("member"),
                                  _null_score().alias("score"), "value"))
        .unionByName(color.select("store_key", F.lit("zset").alias("kind"), "member", "score",
                                  _null_text().alias("value")))
    )


def withdrawal_changes(items: DataFrame, withdrawn: Column) -> DataFrame:
    """The store changes that take the ``withdrawn`` items out of the three views.

    Rows ``store_key, kind, member, action, value``: ``set`` gives a key its new value,
    ``delete`` removes a key or, with ``member``, one member. Only days and payloads of
    withdrawn items are looked at.
    """
    flagged = items.withColumn("_out", F.coalesce(withdrawn, F.lit(False)))
    out, rest = flagged.where("_out"), flagged.where("not _out")
    days = out.select("day").distinct()

    def day_values(some: DataFrame) -> DataFrame:
        touched = some.join(days, "day", "left_semi")
        counts = brand_count_map(brand_counts_per_day(touched))
        return recent_entries(latest_item_per_day(touched)).unionByName(brand_entries(counts)).select("store_key", "value")

    before, after = day_values(flagged), day_values(rest).withColumnRenamed("value", "new_value")
    changed = before.join(after, "store_key", "left").where(~F.col("value").eqNullSafe(F.col("new_value")))
    values = changed.select(
        "store_key", F.lit("string").alias("kind"), _null_text().alias("member"),
        F.when(F.col("new_value").isNull(), "delete").otherwise("set").alias("action"), F.col("new_value").alias("value"),
    )
    gone = out.join(rest.select("payload").distinct(), "payload", "left_anti")
    members = color_entries(color_index(gone)).select("store_key", "kind", "member", F.lit("delete").alias("action"), "value")
    return values.unionByName(members)


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """``store`` after ``changes`` as :func:`withdrawal_changes` gives them."""
    touched = changes.select(F.col("store_key").alias("_key"), F.col("member").alias("_member"))
    same = (F.col("store_key") == F.col("_key")) & F.col("member").eqNullSafe(F.col("_member"))
    new = changes.where(F.col("action") == "set").withColumn("score", _null_score())
    return store.join(touched, same, "left_anti").select(*STORE_COLUMNS).unionByName(new.select(*STORE_COLUMNS))


STORE_RECENT_ITEMS_SQL = """
SELECT substr(store_key, 14) AS day,
       json_extract_string(value, '$.dateAdded') AS dateAdded, json_extract_string(value, '$.id') AS id,
       json_extract_string(value, '$.brand') AS brand, json_extract_string(value, '$.colors') AS colors
FROM store_snapshot WHERE kind = 'string' AND starts_with(store_key, 'event:Recent:')
"""

STORE_TOP_ITEMS_SQL = """
SELECT substr(store_key, 13) AS color,
       CAST(row_number() OVER (PARTITION BY store_key ORDER BY score DESC, encode(member) DESC) AS INTEGER) AS pos,
       json_extract_string(member, '$.dateAdded') AS dateAdded, json_extract_string(member, '$.id') AS id,
       json_extract_string(member, '$.brand') AS brand
FROM store_snapshot WHERE kind = 'zset' AND starts_with(store_key, 'event:Color:')
QUALIFY pos <= 10
"""

STALE_STORE_KEYS_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT store_key, count(*) AS entry_count FROM store_snapshot
WHERE (starts_with(store_key, 'event:Recent:') AND substr(store_key, 14) NOT IN (SELECT day FROM items))
   OR (starts_with(store_key, 'event:Brand:') AND substr(store_key, 13) NOT IN (SELECT day FROM items))
   OR (starts_with(store_key, 'event:Color:') AND substr(store_key, 13) NOT IN (
        SELECT unnest(string_split(colors, ',')) FROM items WHERE colors IS NOT NULL))
GROUP BY store_key
"""
