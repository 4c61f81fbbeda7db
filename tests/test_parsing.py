"""Strict line parsing and the event tables on small hand-built logs."""

from datetime import datetime

import pytest

from honeytrail.operators import events as ev
from honeytrail.sources import parse_events, parse_log_lines, skipped_lines

# Made-up sensor lines for the test, covering the dirty forms logs arrive in.
LINES = [
    ("a", 1, '{"eventid":"cowrie.session.connect","session":"s1","timestamp":"2026-03-02T10:00:00.000001Z","src_ip":"10.0.0.1"}'),
    ("a", 2, '  {"eventid":"cowrie.login.failed","session":"s1","timestamp":"2026-03-02T10:00:01Z","username":7,"password":"p:w"}\r'),
    ("a", 3, '{"eventid":"cowrie.login.success","session":"s1","timestamp":"2026-03-02T10:00:01Z","username":7,"password":"p:w"}'),
    ("a", 4, ""),
    ("a", 5, "   \t "),
    ("a", 6, "null"),
    ("a", 7, "[]"),
    ("a", 8, '"sensor"'),
    ("a", 9, "{'eventid': 'x'}"),
    ("a", 10, '{"eventid":"x"} junk'),
    ("a", 11, '{"eventid":"x"}{"eventid":"y"}'),
    ("a", 12, '{"eventid":"cowrie.session.closed","session":"s1","timestamp":"2026-03-02T07:00:09-03:00","duration":"6.5"}'),
    ("b", 1, '{"eventid":"cowrie.session.closed","session":"s1","timestamp":"bad","duration":"n/a"}'),
    ("b", 2, '{"eventid":"cowrie.command.input","session":"s1","timestamp":"2026-03-02T10:00:02Z","input":"uname -a"}'),
    ("b", 3, '{"eventid":"cowrie.command.input","session":"s1","timestamp":"2026-03-02T10:00:02Z","input":"uname -a"}'),
    ("b", 4, '{"eventid":"cowrie.session.closed","session":"s9","timestamp":"2026-03-02T10:00:09Z","duration":1}'),
    ("b", 5, '{"truncated":'),
    ("b", 6, "{}"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_validity_and_reasons(spark):
    parsed = {(r.file_name, r.line_no): r for r in parse_log_lines(_lines(spark)).collect()}
    assert parsed[("a", 2)].is_valid and parsed[("a", 2)].username == "7"
    assert parsed[("a", 2)].password == "p:w"
    assert parsed[("b", 6)].is_valid and parsed[("b", 6)].eventid is None
    invalid = {k for k, r in parsed.items() if not r.is_valid}
    assert invalid == {("a", n) for n in (4, 5, 6, 7, 8, 9, 10, 11)} | {("b", 5)}
    reasons = {(r.file_name, r.line_no): r.reason for r in skipped_lines(_lines(spark)).collect()}
    assert reasons[("a", 4)] == "blank" and reasons[("a", 5)] == "blank"
    assert {reasons[("a", n)] for n in (6, 7, 8)} == {"not_object"}
    assert {reasons[("a", n)] for n in (9, 10, 11)} == {"malformed"}
    assert reasons[("b", 5)] == "malformed"


def test_sessions_take_last_close(spark):
    events = parse_events(_lines(spark))
    sessions = ev.build_sessions(events.filter(events.eventid.isin(ev.CONNECT, ev.CLOSED))).collect()
    assert len(sessions) == 1
    row = sessions[0]
    assert row.session_id == "s1" and row.src_ip == "10.0.0.1"
    assert row.start_time == datetime(2026, 3, 2, 10, 0, 0, 1)
    # The close in the later file wins even though its fields do not parse.
    assert row.end_time is None and row.duration_ms is None


def test_login_success_from_first_event(spark):
    events = parse_events(_lines(spark), [ev.LOGIN_SUCCESS, ev.LOGIN_FAILED])
    rows = ev.login_attempts(events).collect()
    assert [(r.username, r.password, r.success) for r in rows] == [("7", "p:w", 0)]


def test_commands_are_distinct(spark):
    rows = ev.command_rows(parse_events(_lines(spark), [ev.COMMAND_INPUT])).collect()
    assert [(r.session_id, r.command) for r in rows] == [("s1", "uname -a")]


def test_closes_without_connect_are_kept_aside(spark):
    events = parse_events(_lines(spark), [ev.CONNECT, ev.CLOSED])
    rows = ev.orphan_closes(events).collect()
    assert [(r.session_id, r.duration_ms) for r in rows] == [("s9", 1.0)]


def test_offset_time_is_utc(spark):
    from pyspark.sql import functions as F

    from honeytrail.functions import parse_event_time

    texts = ["2026-03-02T07:00:09-03:00", "2026-03-02T10:00:09+00:00", "2026-03-02T10:00:09", "", "bad"]
    frame = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = [r.t for r in frame.select(parse_event_time(F.col("ts")).alias("t")).collect()]
    assert got == [datetime(2026, 3, 2, 10, 0, 9)] * 2 + [None] * 3


@pytest.mark.parametrize("eventids", [None, ["cowrie.login.failed"]])
def test_each_line_is_decoded_once(spark, eventids):
    """Spark must not decode a line a second time to find out whether it is an event."""
    plan = parse_events(_lines(spark), eventids)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "from_json" in step]
