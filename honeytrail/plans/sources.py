"""The tables of one data folder, derived lazily from the raw inputs.

A data folder holds ``log_lines``, ``geo_responses``, ``attack_rules`` and
``credential_lists`` as Parquet.  Each event table parses only the lines that
can carry its event types (a cheap substring test runs before JSON decoding),
so a report over commands never decodes connect or client-version lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from honeytrail.operators import events as ev
from honeytrail.operators import geo
from honeytrail.sources import parse_events, parse_log_lines, read_log_lines, read_table


class LogTables:
    """Event, geolocation and rule tables of one data folder, built on first use."""

    def __init__(self, spark: SparkSession, folder: str, log: str = "log_lines"):
        self.spark = spark
        self.folder = folder
        self.log = log

    @cached_property
    def lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.folder, self.log)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_log_lines(self.lines)

    @cached_property
    def events(self) -> DataFrame:
        return parse_events(self.lines)

    @cached_property
    def session_events(self) -> DataFrame:
        return parse_events(self.lines, [ev.CONNECT, ev.CLOSED])

    @cached_property
    def opens(self) -> DataFrame:
        return ev.session_opens(parse_events(self.lines, [ev.CONNECT]))

    @cached_property
    def sessions(self) -> DataFrame:
        return ev.build_sessions(self.session_events)

    @cached_property
    def logins(self) -> DataFrame:
        return ev.login_attempts(parse_events(self.lines, [ev.LOGIN_SUCCESS, ev.LOGIN_FAILED]))

    @cached_property
    def commands(self) -> DataFrame:
        return ev.command_rows(parse_events(self.lines, [ev.COMMAND_INPUT]))

    @cached_property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "geo_responses")

    @cached_property
    def ip_geo(self) -> DataFrame:
        return geo.resolve_geo(self.sessions, self.responses)

    @cached_property
    def located_sessions(self) -> DataFrame:
        return geo.sessions_with_geo(self.sessions, self.ip_geo)

    @cached_property
    def rules(self) -> DataFrame:
        return read_table(self.spark, self.folder, "attack_rules")

    @cached_property
    def credential_lists(self) -> DataFrame:
        return read_table(self.spark, self.folder, "credential_lists")
