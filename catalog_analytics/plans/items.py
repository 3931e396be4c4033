"""Validated items: listings whose ``dateAdded`` is an accepted instant.

An item carries its arrival order ``seq``, the parsed instant ``added_at``, its
UTC ``day``, the four original payload strings and the ``payload`` JSON text.
Every view, message and store entry is built from items, so validation happens
once, as column expressions fused into the scan's code-generated stage.
Rejected rows are not dropped silently: :func:`rejected_rows` returns them
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.instants import accepted_instant, rejection_reason, utc_day
from catalog_analytics.functions.payload import payload_json

ITEM_COLUMNS = ("seq", "day", "added_at", "dateAdded", "id", "brand", "colors", "payload")


def with_instant(df: DataFrame) -> DataFrame:
    """``df`` with ``added_at`` (null when ``dateAdded`` is not accepted) and ``day``."""
    return df.withColumn("added_at", accepted_instant(F.col("dateAdded"))).withColumn(
        "day", utc_day(F.col("added_at"))
    )


def valid_items(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items of ``listings``: one row per accepted row, repeated rows kept.

    ``keep`` names extra listing columns to carry along (such as ``ingested_at``).
    """
    parsed = with_instant(listings.where(F.col("dateAdded").isNotNull()))
    return parsed.where(F.col("added_at").isNotNull()).select(
        "seq", "day", "added_at", "dateAdded", "id", "brand", "colors",
        payload_json().alias("payload"), *keep,
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``dateAdded`` is not accepted, with ``reason``."""
    return df.withColumn("reason", rejection_reason(F.col("dateAdded"))).where(F.col("reason").isNotNull())


def rejection_counts(listings: DataFrame) -> DataFrame:
    """Rejected listings rows counted per source file and reason."""
    return rejected_rows(listings).groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("row_count"))


# DuckDB form of the accepted-instant rule and the payload text, shared by the
# answer SQL of every query over items.
PAYLOAD_SQL = (
    "'{' || concat_ws(',', '\"dateAdded\":' || to_json(dateAdded), '\"id\":' || to_json(id), "
    "'\"brand\":' || to_json(brand), '\"colors\":' || to_json(colors)) || '}'"
)

ITEMS_CTE_SQL = r"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(dateAdded,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN TRY_CAST(dateAdded AS TIMESTAMPTZ) END AS added_at_tz
    FROM listings
),
items AS (
    SELECT seq,
           strftime(timezone('UTC', added_at_tz), '%Y-%m-%d') AS day,
           timezone('UTC', added_at_tz) AS added_at,
           CAST(floor(epoch_us(added_at_tz) / 1000000) AS BIGINT) AS epoch_s,
           dateAdded, id, brand, colors,
           {PAYLOAD_SQL} AS payload,
           ingested_at
    FROM parsed
    WHERE added_at_tz IS NOT NULL
)""".replace("{PAYLOAD_SQL}", PAYLOAD_SQL)

VALID_ITEMS_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT seq, day, added_at, dateAdded, id, brand, colors, payload FROM items
"""

REJECTION_REASONS_SQL = f"""
WITH {ITEMS_CTE_SQL}
SELECT source_file,
       CASE WHEN dateAdded IS NULL OR dateAdded = '' THEN 'no_date'
            WHEN dateAdded = 'dateAdded' THEN 'header' ELSE 'bad_date' END AS reason,
       count(*) AS row_count
FROM parsed WHERE added_at_tz IS NULL
GROUP BY ALL
"""
