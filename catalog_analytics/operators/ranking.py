"""Global 1-based rank over a whole DataFrame, without funnelling it into one task.

A window with no partition key moves every row into a single task. Instead the
rows are sorted (a range-partitioned shuffle), written once to the checkpoint
folder so the partitioning is fixed, counted per partition, and each row's rank
is the number of rows in earlier partitions plus its place in its own. Only the
per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` with ``pos_col``: the 1-based rank of each row under ``order``.

    ``order`` must be a total order (end it with a unique column) for ranks to be
    reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.sort(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    # One row per partition of the sorted data: small by construction.
    ranked = tagged.join(F.broadcast(offsets), "_part")
    within = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return ranked.withColumn(pos_col, (F.col("_before") + within + 1).cast("int")).drop(
        "_part", "_row_id", "_before"
    )
