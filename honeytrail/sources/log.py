"""Strict scan of the log: one row per physical line, valid or not."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.jsonl import EVENT_FIELDS, skip_reason, strict_event_array, strict_event_struct

PARSED_COLUMNS = ["file_name", "line_no", "is_valid", *EVENT_FIELDS]


def parse_log_lines(lines: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``is_valid`` and the eight event fields as text (NULL for invalid lines).

    ``more`` names fields to read besides.
    """
    decoded = lines.select("file_name", "line_no", strict_event_array(F.col("line"), more).alias("_event"))
    expanded = decoded.select("file_name", "line_no", F.col("_event").isNotNull().alias("is_valid"), F.inline_outer("_event"))
    return expanded.select(*PARSED_COLUMNS, *more)


def parse_events(lines: DataFrame, eventids: Iterable[str] | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Valid events only, optionally restricted to exact event types.

    When ``eventids`` is given, lines that cannot hold one of them are dropped
    before JSON decoding: a line without a backslash stores strings literally,
    so it must contain the event type's text to carry it.  Lines with escapes
    are always decoded.  Each kept line is decoded once.  ``more`` names fields to
    read besides the usual eight.
    """
    source = lines
    wanted = None if eventids is None else sorted(set(eventids))
    if wanted:
        maybe = F.contains("line", F.lit("\\"))
        for eventid in wanted:
            maybe = maybe | F.contains("line", F.lit(eventid))
        source = lines.filter(maybe)
    decoded = source.select("file_name", "line_no", strict_event_array(F.col("line"), more).alias("_event"))
    # ``inline`` would have Spark drop invalid lines below it as well, and decode each line again for that.  So would a
    # filter on ``_event`` alone; one that also reads an event field stays above.
    expanded = decoded.select("file_name", "line_no", "_event", F.inline_outer("_event"))
    kept = F.col("eventid").isin(*wanted) if wanted else F.col("_event").isNotNull() | F.col("eventid").isNotNull()
    return expanded.filter(kept).withColumn("is_valid", F.lit(True)).select(*PARSED_COLUMNS, *more)


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one strict JSON object, with the reason and the raw text."""
    bad = lines.filter(strict_event_struct(F.col("line")).isNull())
    return bad.select("file_name", "line_no", skip_reason(F.col("line")).alias("reason"), "line")
