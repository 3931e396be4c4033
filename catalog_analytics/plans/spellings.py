"""Clean a store in which one color or brand stands under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.text import spelling_norm
from catalog_analytics.operators.argmax import arg_max
from catalog_analytics.plans.store import brand_counts_from_store, brand_entries, color_entries
from catalog_analytics.plans.views import brand_count_map
from catalog_analytics.session import ensure_checkpoint_dir
from catalog_analytics.sources.schemas import BRAND_KEY_PREFIX, COLOR_KEY_PREFIX, STORE_COLUMNS


def common_names(counts: DataFrame, column: str) -> DataFrame:
    """``column, name`` for each text that gives way to another one of its spelling.

    Texts that differ only in case or edge spaces are named by the one with the greatest
    ``uses``, ties to the greatest in binary order. Blank texts keep their names.
    """
    spelled = counts.withColumn("norm", spelling_norm(F.col(column))).where("norm != ''")
    best = arg_max(spelled.withColumnRenamed(column, "name"), ["norm"], [F.col("uses"), F.col("name")], ["name"])
    return spelled.join(best, "norm").where(F.col(column) != F.col("name")).select(column, "name")


def _renamed(rows: DataFrame, column: str, uses: DataFrame) -> DataFrame:
    # Stored, so that a text with very many rows can be split between tasks when joined.
    names = common_names(uses, column).checkpoint()
    return rows.join(names, column, "left").withColumn(column, F.coalesce("name", column)).drop("name")


def _with_column(rows: DataFrame, prefix: str, column: str) -> DataFrame:
    return rows.withColumn(column, F.substr(F.col("store_key"), F.lit(len(prefix) + 1)))


def merge_spellings(store: DataFrame) -> DataFrame:
    """``store`` with one key per color and one name per brand, whatever the case and edge spaces.

    A merged color holds the members of all its spellings, each once with its greatest score.
    A brand has the same name on every day, and its counts within a day add up. All other
    entries stay as they are, as do brand entries that hold no counts.
    """
    ensure_checkpoint_dir(store.sparkSession)
    is_color = (F.col("kind") == "zset") & F.col("store_key").startswith(COLOR_KEY_PREFIX)
    counts_days = (F.col("kind") == "string") & F.col("store_key").startswith(BRAND_KEY_PREFIX)
    has_counts = counts_days & F.coalesce(F.size(F.from_json("value", "map<string,bigint>")) > 0, F.lit(False))

    members = _with_column(store.where(is_color), COLOR_KEY_PREFIX, "color").select("color", F.col("member").alias("payload"), "score")
    colors = _renamed(members, "color", members.groupBy("color").agg(F.count(F.lit(1)).alias("uses")))
    colors = colors.groupBy("color", "payload").agg(F.max("score").alias("score"))

    counts = brand_counts_from_store(store.where(has_counts))
    brands = _renamed(counts, "brand", counts.groupBy("brand").agg(F.sum("item_count").alias("uses")))
    brands = brands.groupBy("day", "brand").agg(F.sum("item_count").alias("item_count"))

    others = store.where(~(is_color | has_counts)).select(*STORE_COLUMNS)
    return others.unionByName(color_entries(colors)).unionByName(brand_entries(brand_count_map(brands)))

