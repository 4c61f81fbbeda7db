"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from honeytrail.functions.time import parse_event_time, utc_date, utc_day, utc_hour
from honeytrail.functions.jsonl import strict_event_struct, skip_reason, EVENT_FIELDS
from honeytrail.functions.text import credential_pair, decimal_number

__all__ = [
    "parse_event_time",
    "utc_date",
    "utc_day",
    "utc_hour",
    "strict_event_struct",
    "skip_reason",
    "EVENT_FIELDS",
    "credential_pair",
    "decimal_number",
]
