"""Arg-max per key: the whole row that ranks first in each group.

One ``groupBy().agg(max_by(...))`` with a struct ordering key. Spark splits it
into a partial aggregate before the shuffle and a final one after, so each map
task sends at most one candidate per key, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arg_max(df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per distinct ``keys``, the ``columns`` of the row with the greatest ``rank_by``.

    ``rank_by`` is compared field by field; negate a numeric field to prefer its
    smallest value. Ties on the whole of ``rank_by`` must be broken by it (pass a
    unique column last), or the winner among equals is arbitrary.
    """
    order = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(rank_by)])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return df.groupBy(*keys).agg(winner.alias("_winner")).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in columns]
    )


def arg_min(df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per distinct ``keys``, the ``columns`` of the row with the smallest ``rank_by``."""
    order = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(rank_by)])
    winner = F.min_by(F.struct(*[F.col(c) for c in columns]), order)
    return df.groupBy(*keys).agg(winner.alias("_winner")).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in columns]
    )
