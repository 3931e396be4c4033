"""Top-k per key with a 1-based rank column.

``row_number`` over a window filtered to ``<= k``. Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task ships at most ``k``
rows per key: a key holding a third of all rows costs no more shuffle than any
other. Without a limit, a large key is ranked by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.operators.running import rank_within


def distinct_top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
                   pos_col: str = "pos") -> DataFrame:
    """:func:`top_k` of the distinct rows, where rows equal in ``order`` are copies of each other.

    Ranks that copies share are cut to ``k`` before the copies are removed, so only
    candidates for the top are shuffled, not every row.
    """
    if k is None:
        return top_k(df.distinct(), keys, order, k, pos_col)
    window = Window.partitionBy(*keys).orderBy(*order)
    near_top = df.withColumn(pos_col, F.dense_rank().over(window)).where(F.col(pos_col) <= k)
    return top_k(near_top.drop(pos_col).distinct(), keys, order, k, pos_col)


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
          pos_col: str = "pos") -> DataFrame:
    """Rank rows within each key by ``order`` and keep ranks 1 to ``k`` (all when ``k`` is None)."""
    if k is None:
        return rank_within(df, keys, order, pos_col).withColumn(pos_col, F.col(pos_col).cast("int"))
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(window).cast("int")).where(F.col(pos_col) <= k)
