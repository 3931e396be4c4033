"""Jobs over a folder of catalog tables, one function per job.

Every function takes a Spark session and ``tables_dir``, the folder holding
``<table>.parquet`` for the tables it reads (``listings``, ``listing_lines``,
``day_messages``, ``instant_messages``, ``store_snapshot``,
``lookup_requests``, ``client_requests``), and returns a DataFrame. Nothing is collected: the
caller decides whether to show, count or write the result. Jobs that must
leave a table behind (exports, quarantines, store upserts) write it below
``output_path``, by default a new folder under the session's
``spark.checkpoint.dir``, and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions.payload import decode_payload
from catalog_analytics.functions.text import query_argument
from catalog_analytics.plans import items as items_plan, lookups, products, spellings, store, store_changes, views
from catalog_analytics.session import work_dir
from catalog_analytics.sources.folders import replace_table
from catalog_analytics.sources.schemas import DAY_TOPIC
from catalog_analytics.sources.tables import read_table

# The example arguments of the lookups: the busiest day of the sample feed,
# its most asked color, and that day's month.
DEFAULT_LOOKUP_DAY = "2023-02-15"
DEFAULT_LOOKUP_COLOR = "Black"
DEFAULT_RANGE = ("2023-02-01", "2023-02-28")


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def _items(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return items_plan.valid_items(_listings(spark, tables_dir), keep)


def _topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["topic", "offset", "key", "value"]
    return read_table(spark, tables_dir, "day_messages").select(*columns).unionByName(
        read_table(spark, tables_dir, "instant_messages").select(*columns)
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Items and rejected rows.

def valid_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings validated into items with instant, UTC day and payload JSON."""
    return _items(spark, tables_dir).select(*items_plan.ITEM_COLUMNS)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected listings rows per source file and reason."""
    return items_plan.rejection_counts(_listings(spark, tables_dir)).select("source_file", "reason", "row_count")


# The recent view.

def latest_item_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the item added last."""
    latest = views.latest_item_per_day(_items(spark, tables_dir))
    return latest.select("day", "dateAdded", "id", "brand", "colors")


def recent_item_lookup(spark: SparkSession, tables_dir: str, date: str = DEFAULT_LOOKUP_DAY) -> DataFrame:
    """The item added last on ``date``."""
    near = lookups.listings_near_day(_listings(spark, tables_dir), date)
    return lookups.recent_item(views.latest_item_per_day(items_plan.valid_items(near)), date)


# The brand view.

def brand_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per day and brand, every row counted."""
    return views.brand_counts_per_day(_items(spark, tables_dir))


def first_brand_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, only the first-seen brand and its count."""
    return views.first_brand_count_per_day(_items(spark, tables_dir)).select("day", "brand", "item_count")


def brand_count_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the brand counts as one ordered JSON object."""
    return views.brand_count_map(views.brand_counts_per_day(_items(spark, tables_dir)))


def _day_counts(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    near = lookups.listings_near_day(_listings(spark, tables_dir), date)
    return views.brand_counts_per_day(items_plan.valid_items(near))


def brand_counts_lookup(spark: SparkSession, tables_dir: str, date: str = DEFAULT_LOOKUP_DAY) -> DataFrame:
    """The brand counts of ``date``, largest first."""
    return lookups.brand_counts_for_day(_day_counts(spark, tables_dir, date), date, lookups.BY_COUNT)


def brand_counts_by_name(spark: SparkSession, tables_dir: str, date: str = DEFAULT_LOOKUP_DAY) -> DataFrame:
    """The brand counts of ``date`` by brand name, descending."""
    return lookups.brand_counts_for_day(_day_counts(spark, tables_dir, date), date, lookups.BY_NAME)


def brand_counts_for_range(spark: SparkSession, tables_dir: str, first_day: str = DEFAULT_RANGE[0],
                           last_day: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Brand totals over a span of days, largest first."""
    near = lookups.listings_near_day(_listings(spark, tables_dir), first_day, last_day)
    counts = views.brand_counts_per_day(items_plan.valid_items(near))
    return lookups.brand_counts_for_range(counts, first_day, last_day)


# The color view.

def color_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item and color token."""
    return views.color_tokens(_items(spark, tables_dir))


def color_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct payload under every color token it lists, with its score."""
    return views.color_index(_items(spark, tables_dir)).select("color", "payload", "score", "dateAdded", "id", "brand")


def top_items_per_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest distinct items of every color."""
    top = views.top_items_per_color(views.color_members(_items(spark, tables_dir)))
    return top.select("color", "pos", "dateAdded", "id", "brand")


def items_by_color_lookup(spark: SparkSession, tables_dir: str, color: str = DEFAULT_LOOKUP_COLOR) -> DataFrame:
    """The ten newest items of ``color``."""
    lookups.require_argument(color, "color")
    near = lookups.listings_with_color(_listings(spark, tables_dir), color)
    index = views.color_members(items_plan.valid_items(near)).where(F.col("color") == color)
    return lookups.items_by_color(views.top_items_per_color(index), color)


def color_items_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each color's top ten as the JSON array the color lookup returns."""
    top = views.top_items_per_color(views.color_members(_items(spark, tables_dir)))
    return views.color_items_json(top)


def color_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per color: distinct members, newest and oldest score."""
    return views.color_member_counts(views.color_index(_items(spark, tables_dir)))


def approx_color_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per color: estimated distinct members (HyperLogLog++, 1% standard error)."""
    return views.approx_color_member_counts(_items(spark, tables_dir))


# Feed monitoring.


def catalog_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counts for a storefront's filters by brand, color and category."""
    return products.catalog_facets(_items(spark, tables_dir, keep=("categories",)))


# Messages.


# The key-value store.

def _store_entries(listing_items: DataFrame) -> DataFrame:
    latest = views.latest_item_per_day(listing_items)
    count_map = views.brand_count_map(views.brand_counts_per_day(listing_items))
    return store.store_entries(latest, count_map, views.color_index(listing_items))


def kv_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """All three views of listings as store entries, written as a table keyed by store key."""
    table = output_path or work_dir(spark, "kv-export")
    return _written(store.clustered(_store_entries(_items(spark, tables_dir))), table)


def store_recent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-item entries of a store dump as rows."""
    return store.recent_from_store(read_table(spark, tables_dir, "store_snapshot"))


def store_brand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand-count entries of a store dump as one row per day and brand."""
    return store.brand_counts_from_store(read_table(spark, tables_dir, "store_snapshot"))


def store_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best members of every color sorted set of a store dump."""
    return store.top_items_from_store(read_table(spark, tables_dir, "store_snapshot"))


def stale_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys whose day or color has no listings any more."""
    return store.stale_keys(read_table(spark, tables_dir, "store_snapshot"), _items(spark, tables_dir))


def store_upsert(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge listings into a store dump; the result replaces the store at ``output_path`` in one step."""
    listing_items = _items(spark, tables_dir)
    merged = store.upsert_store(
        read_table(spark, tables_dir, "store_snapshot"),
        views.latest_item_per_day(listing_items),
        views.brand_counts_per_day(listing_items),
        views.color_index(listing_items),
    )
    return replace_table(store.clustered(merged), output_path or work_dir(spark, "store-upsert"))


def merge_spellings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge the colors and brands of the store that differ only in case or edge spaces; replaces the store in one step."""
    folder = output_path or work_dir(spark, "merge-spellings")
    before = replace_table(_store_entries(_items(spark, tables_dir)), folder)
    return replace_table(store.clustered(spellings.merge_spellings(before)), folder)


def store_changes_per_day(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The store entries that each day's deliveries changed, written as a log by day."""
    received = _items(spark, tables_dir, keep=("ingested_at",))
    return store_changes.extend_log(received, output_path or work_dir(spark, "store-changes"))


def withdraw_feed_day(
    spark: SparkSession, tables_dir: str, received: str = DEFAULT_LOOKUP_DAY, output_path: str | None = None
) -> DataFrame:
    """Undo a faulty delivery: the store changes that remove all listings received on one UTC date.

    The store at ``output_path`` is replaced in one step by the state after the changes.
    """
    folder = output_path or work_dir(spark, "withdraw-feed-day")
    listing_items = _items(spark, tables_dir, keep=("ingested_at",))
    start = F.to_timestamp(F.lit(f"{received}T00:00:00Z"))
    on_day = (F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 24 HOURS"))
    changes = _written(store.withdrawal_changes(listing_items, on_day), f"{folder}/changes")
    before = replace_table(_store_entries(listing_items), f"{folder}/store")
    replace_table(store.clustered(store.apply_changes(before, changes)), f"{folder}/store")
    return changes


# The lookup service.
