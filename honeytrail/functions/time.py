"""Event-time parsing and UTC calendar buckets.

Sensors write ISO-8601 text.  Only complete text with a ``Z`` or ``+hh:mm`` /
``-hh:mm`` offset is an instant; anything else becomes NULL.  Calendar buckets
are computed arithmetically from the epoch, so they are UTC whatever the
session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full ISO-8601 date-time with optional fraction and a mandatory zone designator.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

_SECONDS_PER_DAY = 86400


def parse_event_time(text: Column) -> Column:
    """Timestamp of an event's ``timestamp`` text, NULL unless it is a full ISO-8601 instant."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def utc_hour(ts: Column) -> Column:
    """UTC clock hour (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
