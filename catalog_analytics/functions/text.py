"""Text helpers: color tokens, spelling normal forms and URL query arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from token edges: Unicode White_Space plus the four
# ASCII information separators, the set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def split_tokens(colors: Column) -> Column:
    """Split a comma list on every comma: no trimming, no case folding, empty tokens kept.

    ``"Blue,"`` gives ``["Blue", ""]`` and ``""`` gives ``[""]``; null stays null.
    """
    return F.split(colors, ",", -1)


def spelling_norm(text: Column) -> Column:
    """``text`` with edge white space removed, then lower-cased (no accent folding)."""
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def _url_decode(text: Column) -> Column:
    """Percent-decode with ``+`` as space; a malformed escape leaves the text as sent."""
    return F.coalesce(F.try_url_decode(text), F.regexp_replace(text, r"\+", " "))


def query_argument(query: Column, name: str) -> Column:
    """The first value named ``name`` in a raw URL query string, decoded; null when absent.

    Parts are separated by ``&``; a part without ``=`` has the empty value.
    Names and values are percent-decoded with ``+`` as space.
    """
    parts = F.split(query, "&", -1)
    pairs = F.transform(
        F.filter(parts, lambda p: p != ""),
        lambda p: F.struct(
            _url_decode(F.substring_index(p, "=", 1)).alias("name"),
            F.when(F.instr(p, "=") > 0, _url_decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias(
                "value"
            ),
        ),
    )
    named = F.filter(pairs, lambda kv: kv["name"] == F.lit(name))
    return F.try_element_at(named, F.lit(1))["value"]
