"""Event tables built from the parsed log.

Every conflict between repeated events is settled by line order, the pair
(``file_name``, ``line_no``).  First-wins and last-wins rules are expressed as
``min`` / ``max`` of a struct that starts with the line order, inside an
ordinary ``groupBy``: the aggregate runs partially before the shuffle, so
re-sent runs of lines collapse map-side, and NULL keys group together (the
tables treat NULLs in a key as equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.text import decimal_number
from honeytrail.functions.time import parse_event_time

# The event types that feed a table, by route.
CONNECT = "cowrie.session.connect"
CLOSED = "cowrie.session.closed"
LOGIN_SUCCESS = "cowrie.login.success"
LOGIN_FAILED = "cowrie.login.failed"
COMMAND_INPUT = "cowrie.command.input"

# Event types that other reports read.
FILE_DOWNLOAD = "cowrie.session.file_download"
CLIENT_KEX = "cowrie.client.kex"
CLIENT_VERSION = "cowrie.client.version"

ROUTES = {
    CONNECT: "open",
    CLOSED: "close",
    LOGIN_SUCCESS: "login",
    LOGIN_FAILED: "login",
    COMMAND_INPUT: "command",
}

SESSION_COLUMNS = ["session_id", "src_ip", "start_time", "end_time", "duration_ms"]
LOGIN_COLUMNS = ["session_id", "username", "password", "success", "timestamp", "ts_raw"]
COMMAND_COLUMNS = ["session_id", "command", "timestamp", "ts_raw"]


def route_of(eventid) -> F.Column:
    """The route of an exact event type: open, close, login, command or ignored."""
    expr = F
    for eventid_value, route in ROUTES.items():
        expr = expr.when(eventid == F.lit(eventid_value), F.lit(route))
    return expr.otherwise(F.lit("ignored"))


def route_events(events: DataFrame) -> DataFrame:
    """Every valid event with its route (``file_name, line_no, eventid, route``)."""
    return events.select("file_name", "line_no", "eventid", route_of(F.col("eventid")).alias("route"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Valid events per exact ``eventid`` (NULL included) with that type's route."""
    counts = events.groupBy("eventid").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("eventid", route_of(F.col("eventid")).alias("route"), "events")


def ingest_report(parsed: DataFrame, *more: Column) -> DataFrame:
    """Load audit over :func:`parse_log_lines` output: lines read, processed and skipped; ``more`` aggregates come last."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("is_valid")).alias("events_processed"),
        F.count_if(~F.col("is_valid")).alias("lines_skipped"),
        *more,
    )


def line_order(*payload: str) -> F.Column:
    return F.struct(F.col("file_name"), F.col("line_no"), *[F.col(c) for c in payload])


def session_opens(events: DataFrame) -> DataFrame:
    """First connect per session in line order: ``session_id, src_ip, start_time``.

    Connects without a session id cannot be matched to anything; they are
    grouped by (``src_ip``, timestamp text) so a re-sent line still gives one row.
    """
    connects = events.filter(F.col("eventid") == F.lit(CONNECT))
    keyed = connects.filter(F.col("session").isNotNull())
    first = keyed.groupBy("session").agg(F.min(line_order("src_ip", "timestamp")).alias("first"))
    with_id = first.select(
        F.col("session").alias("session_id"),
        F.col("first.src_ip").alias("src_ip"),
        parse_event_time(F.col("first.timestamp")).alias("start_time"),
    )
    anonymous = (
        connects.filter(F.col("session").isNull())
        .select("src_ip", "timestamp")
        .distinct()
        .select(
            F.lit(None).cast("string").alias("session_id"),
            "src_ip",
            parse_event_time(F.col("timestamp")).alias("start_time"),
        )
    )
    return with_id.unionByName(anonymous)


def last_closes(events: DataFrame) -> DataFrame:
    """Last close per non-NULL session id in line order, with how many closes it had.

    Columns: ``session_id, end_time, duration_ms, closes``.  ``duration`` is
    read as a number unscaled; numeric text counts, anything else is NULL.
    """
    closes = events.filter((F.col("eventid") == F.lit(CLOSED)) & F.col("session").isNotNull())
    last = closes.groupBy("session").agg(
        F.max(line_order("timestamp", "duration")).alias("last"),
        F.count(F.lit(1)).alias("closes"),
    )
    return last.select(
        F.col("session").alias("session_id"),
        parse_event_time(F.col("last.timestamp")).alias("end_time"),
        decimal_number(F.col("last.duration")).alias("duration_ms"),
        "closes",
    )


def session_state(events: DataFrame) -> DataFrame:
    """Per session, its first connect and last close in line order, from one aggregate.

    Connects without a session id are their own group, keyed by address and timestamp text; closes
    without a session id are ignored.
    """
    anonymous = F.col("session").isNull()
    opened = F.col("eventid") == F.lit(CONNECT)
    closed = (F.col("eventid") == F.lit(CLOSED)) & ~anonymous
    keyed = events.filter(opened | closed).select(
        F.col("session").alias("session_id"),
        F.when(anonymous, F.col("src_ip")).alias("anon_ip"),
        F.when(anonymous, F.col("timestamp")).alias("anon_ts"),
        F.when(opened, line_order("src_ip", "timestamp")).alias("connect"),
        F.when(closed, line_order("timestamp", "duration")).alias("close"),
    )
    return keyed.groupBy("session_id", "anon_ip", "anon_ts").agg(
        F.min("connect").alias("first_connect"), F.max("close").alias("last_close")
    )


def sessions_from_state(state: DataFrame, *more: Column) -> DataFrame:
    """The sessions table from :func:`session_state`: the groups that have a connect; ``more`` columns come last."""
    return state.filter(F.col("first_connect").isNotNull()).select(
        "session_id",
        F.col("first_connect.src_ip").alias("src_ip"),
        parse_event_time(F.col("first_connect.timestamp")).alias("start_time"),
        parse_event_time(F.col("last_close.timestamp")).alias("end_time"),
        decimal_number(F.col("last_close.duration")).alias("duration_ms"),
        *more,
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Sessions table: every open with the end time and duration of its last close, read in one scan."""
    return sessions_from_state(session_state(events))


def login_attempts(events: DataFrame) -> DataFrame:
    """Login attempts table: one row per (session, username, password, timestamp text).

    ``success`` comes from the first event of the key in line order.
    """
    logins = events.filter(F.col("eventid").isin(LOGIN_SUCCESS, LOGIN_FAILED))
    first = logins.groupBy("session", "username", "password", "timestamp").agg(
        F.min(line_order("eventid")).alias("first")
    )
    return first.select(
        F.col("session").alias("session_id"),
        "username",
        "password",
        F.when(F.col("first.eventid") == F.lit(LOGIN_SUCCESS), 1).otherwise(0).alias("success"),
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        F.col("timestamp").alias("ts_raw"),
    )


def command_rows(events: DataFrame) -> DataFrame:
    """Commands table: one row per distinct (session, command text, timestamp text)."""
    commands = events.filter(F.col("eventid") == F.lit(COMMAND_INPUT))
    distinct = commands.select(
        F.col("session").alias("session_id"), F.col("input").alias("command"), F.col("timestamp").alias("ts_raw")
    ).distinct()
    return distinct.select("session_id", "command", parse_event_time(F.col("ts_raw")).alias("timestamp"), "ts_raw")


def file_downloads(events: DataFrame) -> DataFrame:
    """Downloads table: one row per distinct (session, URL, file hash, timestamp text) of fetched files.

    Reads events with ``url`` and ``shasum``.
    """
    fetched = events.filter((F.col("eventid") == F.lit(FILE_DOWNLOAD)) & F.col("url").isNotNull())
    distinct = fetched.select(F.col("session").alias("session_id"), "url", "shasum", F.col("timestamp").alias("ts_raw")).distinct()
    return distinct.select("session_id", "url", "shasum", parse_event_time(F.col("ts_raw")).alias("timestamp"), "ts_raw")


def orphan_closes(events: DataFrame) -> DataFrame:
    """Closes of session ids that have no connect in the input, kept for later loads."""
    connected = events.filter((F.col("eventid") == F.lit(CONNECT)) & F.col("session").isNotNull()).select(
        F.col("session").alias("session_id")
    )
    return last_closes(events).join(connected, "session_id", "left_anti")


def orphan_activity(sessions: DataFrame, logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Session ids with logins or commands but no open, with their attempt and command counts."""
    attempts = logins.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    typed = commands.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("commands")
    )
    active = attempts.join(typed, "session_id", "full_outer")
    opened = sessions.filter(F.col("session_id").isNotNull()).select("session_id")
    return active.join(opened, "session_id", "left_anti").select(
        "session_id",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("commands", F.lit(0)).alias("commands"),
    )


def dedup_report(events: DataFrame, sessions_opened: DataFrame, logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Per route, routed events, rows kept in its table and repeats dropped."""
    routed = (
        route_events(events)
        .filter(F.col("route").isin("open", "login", "command"))
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    kept = (
        sessions_opened.select(F.lit("open").alias("route"))
        .unionByName(logins.select(F.lit("login").alias("route")))
        .unionByName(commands.select(F.lit("command").alias("route")))
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    routes = events.sparkSession.createDataFrame([("open",), ("login",), ("command",)], "route string")
    joined = routes.join(routed, "route", "left").join(kept, "route", "left")
    events_n = F.coalesce("events", F.lit(0))
    kept_n = F.coalesce("kept", F.lit(0))
    return joined.select("route", events_n.alias("events"), kept_n.alias("kept"), (events_n - kept_n).alias("dropped"))


def table_counts(sessions: DataFrame, logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Total rows of the three event tables, one row per table name."""
    return (
        sessions.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("sessions").alias("table_name"), "row_count")
        .unionByName(
            logins.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("login_attempts").alias("table_name"), "row_count"
            )
        )
        .unionByName(
            commands.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("commands").alias("table_name"), "row_count")
        )
    )
