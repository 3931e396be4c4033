"""Reusable DataFrame operators built from Spark's own aggregates and windows."""

from catalog_analytics.operators.argmax import arg_max
from catalog_analytics.operators.components import connected_components
from catalog_analytics.operators.jsonagg import json_array_per_group, json_object_per_group
from catalog_analytics.operators.prefix import running_max_before
from catalog_analytics.operators.ranking import global_rank
from catalog_analytics.operators.running import rank_within, running_sum
from catalog_analytics.operators.topk import distinct_top_k, top_k

__all__ = [
    "arg_max", "connected_components", "distinct_top_k", "global_rank", "json_array_per_group", "json_object_per_group",
    "rank_within", "running_max_before", "running_sum", "top_k",
]
