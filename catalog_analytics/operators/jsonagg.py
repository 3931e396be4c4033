"""Gather a group's rows into one ordered JSON text (object or array).

Used for stored forms whose unit is a whole group: a day's brand-count object
(one entry per brand of that day) and a color's top-ten array (at most ten
entries). The group must already be reduced to those entries; the rows behind
them are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.payload import json_text_array


def json_object_per_group(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
                          descending_by: Sequence[str], out_col: str) -> DataFrame:
    """Per ``keys``, a JSON object ``{name: value}`` with entries ordered by ``descending_by`` (all descending)."""
    entry = F.struct(*[F.col(c) for c in descending_by], F.col(name_col).alias("_name"),
                     F.col(value_col).alias("_value"))
    entries = F.sort_array(F.collect_list(entry), asc=False)
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["_name"], e["_value"])))
    return df.groupBy(*keys).agg(F.to_json(as_map).alias(out_col))


def json_array_per_group(df: DataFrame, keys: Sequence[str], position_col: str, element: Column,
                         out_col: str) -> DataFrame:
    """Per ``keys``, a JSON array of ``element`` structs in ``position_col`` order; null fields left out."""
    items = F.sort_array(F.collect_list(F.struct(F.col(position_col).alias("_pos"), element.alias("_item"))))
    return df.groupBy(*keys).agg(json_text_array(F.transform(items, lambda x: x["_item"])).alias(out_col))
