"""Instants: the accepted ``dateAdded`` format, UTC days and whole seconds.

Every view keys records by the instant in ``dateAdded``. Only one shape is
accepted: ``yyyy-MM-ddTHH:mm:ss``, an optional fraction of 1 to 9 digits and
then ``Z`` or a ``+HH:MM``/``-HH:MM`` offset, naming a real calendar time. A
lenient parser would read ``10:15:00`` as today or ``2023`` as New Year, so the
text is matched against the pattern first and only then cast; the cast itself
rejects impossible dates such as ``2023-02-30``. Fractions are truncated to
microseconds. All of it is built-in column expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text shape of an instant (ISO-8601 with a mandatory zone).
ACCEPTED_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def accepted_instant(text: Column) -> Column:
    """The instant named by ``text`` as a TIMESTAMP, or null when it is not accepted."""
    return F.when(text.rlike(ACCEPTED_INSTANT_PATTERN), text.try_cast("timestamp"))


def is_accepted_instant(text: Column) -> Column:
    """True when ``text`` is an accepted instant; false (never null) otherwise."""
    return F.coalesce(accepted_instant(text).isNotNull(), F.lit(False))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of ``instant`` as ``yyyy-MM-dd`` text, whatever the session zone."""
    days = F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")


def epoch_seconds(instant: Column) -> Column:
    """Whole seconds since the epoch, rounded down (fractions ignored)."""
    return F.unix_seconds(instant)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down; negative when ``later`` is earlier."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / MICROS_PER_SECOND).cast("long")


def rejection_reason(text: Column) -> Column:
    """Why ``text`` is not an accepted instant: ``no_date``, ``header`` or ``bad_date``.

    Null for accepted instants. The text is tested as it is, without trimming
    or case folding.
    """
    return (
        F.when(is_accepted_instant(text), F.lit(None).cast("string"))
        .when(text.isNull() | (text == ""), F.lit("no_date"))
        .when(text == "dateAdded", F.lit("header"))
        .otherwise(F.lit("bad_date"))
    )
