"""One current row per product, kept up to date from a stream of catalog CSV files.

A product's current row is its accepted record with the greatest instant; ties go to the
first by file name, then line. That order does not depend on when a file arrives, so late
files and copies never replace a newer row. Each micro-batch is reduced to its own best
record per product and merged into the buckets that hold these products
(:mod:`.keyed`); records whose date cannot be used go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.operators.argmax import arg_min
from catalog_analytics.plans.items import rejected_rows, with_instant
from catalog_analytics.sources.csv_files import stream_catalog_csv
from catalog_analytics.sources.schemas import CSV_COLUMNS
from catalog_analytics.streaming import batches, keyed

PRODUCT_COLUMNS = ("id", "day", *CSV_COLUMNS[1:])
_ORDER = {"added_at": "timestamp", "file_name": "string", "line_no": "int"}
_SCHEMA = ", ".join([f"{name} string" for name in PRODUCT_COLUMNS] + [f"{name} {kind}" for name, kind in _ORDER.items()])
_QUARANTINE_SCHEMA = "file_name string, line_no int, dateAdded string, reason string"


def current_rows(records: DataFrame) -> DataFrame:
    """Per product id the record that counts now."""
    order = [-F.unix_micros("added_at"), F.col("file_name"), F.col("line_no")]
    return arg_min(records, ["id"], order, [*PRODUCT_COLUMNS[1:], *_ORDER])


def product_table(buckets: int = keyed.DEFAULT_BUCKETS) -> keyed.KeyedTable:
    return keyed.KeyedTable(_SCHEMA, ("id",), lambda rows, changes: current_rows(rows.unionByName(changes)), buckets)


def _paths(root: str) -> tuple[str, str, str]:
    return f"{root}/products", f"{root}/products-quarantine", f"{root}/checkpoints/products"


def start_products(spark: SparkSession, csv_folder: str, root: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True, buckets: int = keyed.DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep the product table under ``root`` current; use the same ``buckets`` in every run and when reading."""
    products, quarantine, checkpoint = _paths(root)
    table = product_table(buckets)

    def write(records: DataFrame, batch_id: int) -> None:
        records.persist()
        try:
            accepted = with_instant(records).where(F.col("added_at").isNotNull() & F.col("id").isNotNull())
            keyed.update(products, table, current_rows(accepted), batch_id)
            rejected = rejected_rows(records).select("file_name", "line_no", "dateAdded", "reason")
            batches.write_batch(rejected, quarantine, batch_id)
        finally:
            records.unpersist()

    writer = stream_catalog_csv(spark, csv_folder, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_products(spark: SparkSession, root: str, buckets: int = keyed.DEFAULT_BUCKETS) -> DataFrame:
    """The current row of every product as of the last committed batch."""
    products, _, checkpoint = _paths(root)
    return keyed.read(spark, products, checkpoint, product_table(buckets)).select(*PRODUCT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose date cannot be used, with the reason."""
    _, quarantine, checkpoint = _paths(root)
    return batches.read_folded(spark, quarantine, checkpoint, lambda rows: rows, _QUARANTINE_SCHEMA)


def compact(spark: SparkSession, root: str, buckets: int = keyed.DEFAULT_BUCKETS) -> None:
    """Put the product table and the quarantine, written by many batches, into one snapshot each."""
    products, quarantine, checkpoint = _paths(root)
    keyed.compact(spark, products, checkpoint, product_table(buckets))
    batches.compact(spark, quarantine, checkpoint, lambda rows: rows, _QUARANTINE_SCHEMA)
