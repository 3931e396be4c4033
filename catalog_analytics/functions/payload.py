"""The item payload: the JSON text every view, message and store entry carries.

Keys ``dateAdded``, ``id``, ``brand``, ``colors`` in this order, holding the
original strings; null fields are left out; no white space between tokens;
quote, backslash and control characters escaped and every other character
written as it is. Spark's JSON writer produces exactly that text, so the
payload is one ``to_json`` over a struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The payload fields, in their fixed order.
PAYLOAD_FIELDS = ("dateAdded", "id", "brand", "colors")

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PAYLOAD_FIELDS])

_WRITE_OPTIONS = {"ignoreNullFields": "true"}


def payload_json(
    date_added: Column | str = "dateAdded",
    item_id: Column | str = "id",
    brand: Column | str = "brand",
    colors: Column | str = "colors",
) -> Column:
    """The payload text of one record; null fields are omitted."""
    fields = F.struct(
        F.col(date_added).alias("dateAdded") if isinstance(date_added, str) else date_added.alias("dateAdded"),
        F.col(item_id).alias("id") if isinstance(item_id, str) else item_id.alias("id"),
        F.col(brand).alias("brand") if isinstance(brand, str) else brand.alias("brand"),
        F.col(colors).alias("colors") if isinstance(colors, str) else colors.alias("colors"),
    )
    return F.to_json(fields, _WRITE_OPTIONS)


def _only_element(text: Column, kind: str) -> Column:
    """``text`` read as the only element of a JSON array, or null.

    The parser stops at the end of a value and ignores what follows it; inside an
    array, trailing text is an error.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(read) == 1, F.get(read, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object (not an array, scalar, ``null`` or a cut-off text)."""
    return F.coalesce(_only_element(text, "map<string,string>").isNotNull(), F.lit(False))


def decode_payload(text: Column) -> Column:
    """The payload fields of ``text`` as a struct, or null when it is not a JSON object.

    Absent fields and JSON nulls are null; other fields are ignored.
    """
    return _only_element(text, PAYLOAD_SCHEMA.simpleString())


def json_text_array(elements: Column) -> Column:
    """JSON array text of an array of structs; null struct fields are left out."""
    return F.to_json(elements, _WRITE_OPTIONS)
