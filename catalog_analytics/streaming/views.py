"""Streaming upkeep of the three views, as store entries, from a stream of listings.

One source definition feeds one streaming query per view, each with its own
checkpoint, so the views can be restarted, replayed and scaled independently. A
micro-batch is reduced to one change per key (the newest item of a day, the counts
to add to a day's brands, the best members of a color) and merged into the entries
it touches, in a table per view (:mod:`.keyed`). The tables are current after every
batch and are read as they are. They also are the state: no row is kept elsewhere,
and no day is ever closed, so a late row for an old day still counts and wins where
it should.

* Recent: greatest instant, first arrival on ties.
* Brand: counts are added exactly once, as a replayed batch starts from the entries
  that its first attempt found.
* Color: only the best ``k`` members are stored. Members are never deleted, so the top
  ``k`` of the stored and the new ones is the top ``k`` of all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.functions.payload import PAYLOAD_FIELDS, decode_payload
from catalog_analytics.plans import items as items_plan
from catalog_analytics.plans import views
from catalog_analytics.sources.schemas import BRAND_KEY_PREFIX, COLOR_KEY_PREFIX, RECENT_KEY_PREFIX
from catalog_analytics.streaming import entries, keyed

RECENT = "recent"
BRAND = "brand"
COLOR = "color"
ALL_VIEWS = (RECENT, BRAND, COLOR)

BRAND_SCHEMA = "day string, brand string, item_count bigint"

# Called after a batch's rows are written and before Spark records the batch
# as done, with (view, batch_id); for metrics or alerting.
BatchHook = Callable[[str, int], None]


def view_dir(root: str, view: str) -> str:
    return f"{root}/views/{view}"


def checkpoint_dir(root: str, view: str) -> str:
    return f"{root}/checkpoints/{view}"


def _recent_changes(items: DataFrame) -> DataFrame:
    return views.latest_item_per_day(items).select(entries.recent_key(F.col("day")), F.col("payload").alias("value"), "added_at", F.col("seq").alias("arrival"))


def _brand_changes(items: DataFrame) -> DataFrame:
    return views.brand_counts_per_day(items).select(entries.brand_key(F.col("day")), "brand", "item_count")


def _color_changes(items: DataFrame, k: int | None) -> DataFrame:
    best = views.color_index(items) if k is None else views.top_items_per_color(views.color_members(items), k)
    return best.select(entries.color_key(F.col("color")), F.col("payload").alias("member"), "score", F.lit(0).cast("long").alias("arrival"))


def _tables(k: int | None) -> dict[str, tuple[keyed.KeyedTable, Callable[[DataFrame], DataFrame]]]:
    return {
        RECENT: (entries.recent_table(), _recent_changes),
        BRAND: (entries.brand_table(), _brand_changes),
        COLOR: (entries.member_table(k), lambda items: _color_changes(items, k)),
    }


def start_view_streams(listings: DataFrame, root: str, views_to_run: tuple[str, ...] = ALL_VIEWS,
                       k: int | None = views.DEFAULT_TOP, available_now: bool = True,
                       processing_time: str | None = None,
                       on_batch_written: BatchHook | None = None) -> list[StreamingQuery]:
    """Start one streaming query per view over the streaming DataFrame ``listings``.

    ``root`` holds the view tables and the checkpoints. With ``available_now``
    the queries stop once the input present at start is processed; otherwise
    they run every ``processing_time`` until stopped.
    """
    stream_items, tables = items_plan.valid_items(listings), _tables(k)

    def sink(view: str) -> Callable[[DataFrame, int], None]:
        table, changes = tables[view]

        def write(items: DataFrame, batch_id: int) -> None:
            keyed.update(view_dir(root, view), table, changes(items), batch_id)
            if on_batch_written is not None:
                on_batch_written(view, batch_id)
        return write

    started = []
    for view in views_to_run:
        writer = stream_items.writeStream.option("checkpointLocation", checkpoint_dir(root, view))
        writer = writer.queryName(f"catalog_{view}_view").foreachBatch(sink(view))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        started.append(writer.start())
    return started


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; raise the first failure."""
    for query in queries:
        query.awaitTermination()


def _stored(spark: SparkSession, root: str, view: str, k: int | None) -> DataFrame:
    return keyed.read(spark, view_dir(root, view), checkpoint_dir(root, view), _tables(k)[view][0])


def _rest(prefix: str) -> Column:
    return F.substr(F.col("store_key"), F.lit(len(prefix) + 1))


def read_view(spark: SparkSession, root: str, view: str, k: int | None = views.DEFAULT_TOP) -> DataFrame:
    """A view as rows, as of its last committed batch: a day's item, a brand's count on a day, or a color's member."""
    rows = _stored(spark, root, view, k)
    if view == BRAND:
        return entries.brand_totals(rows).select(_rest(BRAND_KEY_PREFIX).alias("day"), "brand", "item_count")
    fields = [F.col(f"_fields.{name}").alias(name) for name in PAYLOAD_FIELDS]
    if view == RECENT:
        decoded = rows.select("*", decode_payload(F.col("value")).alias("_fields"))
        return decoded.select(_rest(RECENT_KEY_PREFIX).alias("day"), *fields, F.col("value").alias("payload"), "added_at", F.col("arrival").alias("seq"))
    decoded = rows.select("*", decode_payload(F.col("member")).alias("_fields"))
    return decoded.select(_rest(COLOR_KEY_PREFIX).alias("color"), F.col("member").alias("payload"), "score", *fields[:3])


def compact_views(spark: SparkSession, root: str, views_to_compact: tuple[str, ...] = ALL_VIEWS,
                  k: int | None = views.DEFAULT_TOP) -> None:
    """Put each view's table, written by many batches, into one snapshot."""
    for view in views_to_compact:
        keyed.compact(spark, view_dir(root, view), checkpoint_dir(root, view), _tables(k)[view][0])


def read_store(spark: SparkSession, root: str, k: int | None = views.DEFAULT_TOP) -> DataFrame:
    """The entries of all three views in the key-value store layout (color keys hold their top ``k``)."""
    strings = [entries.string_entries(_stored(spark, root, view, k)) for view in (RECENT, BRAND)]
    return strings[0].unionByName(strings[1]).unionByName(entries.member_entries(_stored(spark, root, COLOR, k)))


def read_top_items(spark: SparkSession, root: str, k: int | None = views.DEFAULT_TOP) -> DataFrame:
    """The stored color view ranked: ``color, pos`` and the member's fields."""
    return views.top_items_per_color(read_view(spark, root, COLOR, k), k)
