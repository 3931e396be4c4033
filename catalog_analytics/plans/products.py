"""Products across listings: which ids stand for the same shoe, and how many products match a storefront's filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.text import split_tokens
from catalog_analytics.operators.argmax import arg_max
from catalog_analytics.operators.components import connected_components
from catalog_analytics.plans.items import ITEMS_CTE_SQL
from catalog_analytics.session import ensure_checkpoint_dir


def product_groups(items: DataFrame) -> DataFrame:
    """Groups of ids whose items share a product code of ``asins``, directly or through other ids.

    One row ``id, group_id, group_size`` per non-null id; ``group_id`` is the smallest id of
    the group in binary order. Ids and codes are exact text; empty codes link nothing.
    """
    ensure_checkpoint_dir(items.sparkSession)
    named = items.where(F.col("id").isNotNull())
    # Numbered in the order of the text, so that the smallest number names the smallest id.
    ids = named.select("id").distinct().sort("id").checkpoint().select("id", F.monotonically_increasing_id().alias("node"))
    coded = named.select("id", F.explode(split_tokens(F.col("asins"))).alias("code")).where("code != ''").distinct()
    coded = coded.join(ids, "id").select("code", "node").checkpoint()
    first = coded.groupBy("code").agg(F.min("node").alias("first")).checkpoint()
    found = connected_components(coded.join(first, "code").select("node", "first"))
    grouped = ids.join(found, "node", "left").select("id", "node", F.coalesce("component", "node").alias("component")).checkpoint()
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(ids.select(F.col("node").alias("component"), F.col("id").alias("group_id")), "component").checkpoint()
    return grouped.join(groups, "component").select("id", "group_id", "group_size")


def _choices(values: Column) -> Column:
    """No filter (null), and each distinct value that is not empty."""
    no_filter = F.array(F.lit(None).cast("string"))
    return F.coalesce(F.concat(no_filter, F.array_distinct(F.filter(values, lambda v: v != ""))), no_filter)


def catalog_facets(items: DataFrame) -> DataFrame:
    """Products per ``brand, color, category``, alone and in every combination that has any; null means no filter.

    A product is an id as its latest item describes it (ties to the first arrival). ``items`` also hold ``categories``.
    Counts are added up before they are shuffled, so a popular brand or the total costs no more than others.
    """
    named = items.where(F.col("id").isNotNull())
    products = arg_max(named, ["id"], [F.col("added_at"), -F.col("seq")], ["brand", "colors", "categories"])
    filters = (
        products.select(F.explode(_choices(F.array("brand"))).alias("brand"), "colors", "categories")
        .select("brand", F.explode(_choices(split_tokens(F.col("colors")))).alias("color"), "categories")
        .select("brand", "color", F.explode(_choices(split_tokens(F.col("categories")))).alias("category"))
    )
    return filters.groupBy("brand", "color", "category").agg(F.count(F.lit(1)).alias("product_count"))


CATALOG_FACETS_SQL = f"""
WITH {ITEMS_CTE_SQL},
products AS (
    SELECT i.id, i.brand, i.colors, l.categories FROM items i JOIN listings l ON l.seq = i.seq WHERE i.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY i.added_at DESC, i.seq) = 1
),
brands AS (SELECT id, brand FROM products WHERE brand <> '' UNION ALL SELECT id, NULL FROM products),
colors AS (
    SELECT DISTINCT id, color FROM (SELECT id, unnest(string_split(colors, ',')) AS color FROM products) WHERE color <> ''
    UNION ALL SELECT id, NULL FROM products
),
categories AS (
    SELECT DISTINCT id, category FROM (SELECT id, unnest(string_split(categories, ',')) AS category FROM products) WHERE category <> ''
    UNION ALL SELECT id, NULL FROM products
)
SELECT brand, color, category, count(*) AS product_count
FROM brands JOIN colors USING (id) JOIN categories USING (id) GROUP BY ALL
"""
