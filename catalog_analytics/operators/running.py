"""Running sums and ranks within a key, where one key may hold any share of the rows.

A window partitioned by the key puts all its rows into one task. Here the rows are
sorted by key and order into ranges and stored, so a large key lies in several
ranges. Each range sums its own rows; a key that began in an earlier range adds
the sum of its rows there. Only the first key of a range can have begun earlier,
so the table of these sums has at most one row per range and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.session import ensure_checkpoint_dir


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, out_col: str) -> DataFrame:
    """``df`` with ``out_col``: the sum of ``value`` over the rows of the same ``keys`` up to and including this one.

    Null keys are one key. ``order`` must rank the rows of a key without ties, or sums among equals are arbitrary.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.withColumn("_value", value.cast("long")).sort(*keys, *order).checkpoint()
    placed = ordered.withColumn("_range", F.spark_partition_id())
    sums = placed.groupBy("_range", *keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = sums.select(F.col("_range").alias("_r"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.sum("_sum").over(earlier).alias("_before"))
    same = F.col("_range") == F.col("_r")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_k{i}"))
    so_far = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_within", F.sum("_value").over(so_far))
    joined = summed.join(F.broadcast(begun.where(F.col("_before").isNotNull())), same, "left")
    return joined.select(*df.columns, (F.col("_within") + F.coalesce("_before", F.lit(0))).alias(out_col))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` with ``pos_col``: the 1-based rank of each row among those of its ``keys``."""
    return running_sum(df, keys, order, F.lit(1), pos_col)
