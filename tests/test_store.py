"""Stored tables: repeated, split, reordered and interrupted loads end equal to one clean load."""

import os

import pytest
from pyspark.sql import functions as F

from honeytrail.operators import events as ev
from honeytrail.plans.store import EventStore, StopLoad
from honeytrail.sources import parse_events

# Made-up sensor lines: a close before its connect in a later file, a second
# connect from another address, a re-sent login, a connect without a session.
LINES = [
    ("d1", 1, '{"eventid":"cowrie.session.closed","session":"s1","timestamp":"2026-03-02T10:05:00Z","duration":"300"}'),
    ("d1", 2, '{"eventid":"cowrie.login.failed","session":"s2","timestamp":"2026-03-02T11:00:01Z","username":"root","password":""}'),
    ("d1", 3, '{"eventid":"cowrie.session.connect","session":"s2","timestamp":"2026-03-02T11:00:00Z","src_ip":"10.0.0.2"}'),
    ("d1", 4, "not json"),
    ("d2", 1, '{"eventid":"cowrie.session.connect","session":"s1","timestamp":"2026-03-02T10:00:00Z","src_ip":"10.0.0.1"}'),
    ("d2", 2, '{"eventid":"cowrie.session.connect","session":"s1","timestamp":"2026-03-02T10:00:01Z","src_ip":"10.0.0.9"}'),
    ("d2", 3, '{"eventid":"cowrie.login.success","session":"s2","timestamp":"2026-03-02T11:00:01Z","username":"root","password":""}'),
    ("d2", 4, '{"eventid":"cowrie.command.input","session":"s1","timestamp":"2026-03-02T10:01:00Z","input":"uname -a"}'),
    ("d3", 1, '{"eventid":"cowrie.session.closed","session":"s1","timestamp":"2026-03-02T10:06:00Z","duration":6.5}'),
    ("d3", 2, '{"eventid":"cowrie.command.input","session":"s1","timestamp":"2026-03-02T10:01:00Z","input":"uname -a"}'),
    ("d3", 3, '{"eventid":"cowrie.session.connect","timestamp":"2026-03-02T12:00:00Z","src_ip":"10.0.0.3"}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _expected(spark):
    lines = _lines(spark)
    events = parse_events(lines)
    return (
        _rows(ev.build_sessions(events)),
        _rows(ev.login_attempts(events)),
        _rows(ev.command_rows(events)),
    )


def _stored(store):
    return _rows(store.sessions()), _rows(store.login_attempts()), _rows(store.commands())


def test_whole_load_twice(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    audit = store.load(_lines(spark)).collect()[0]
    assert (audit.lines_read, audit.events_processed, audit.lines_skipped) == (11, 10, 1)
    first = _stored(store)
    store.load(_lines(spark))
    assert _stored(store) == first == _expected(spark)


def test_files_in_reverse_order(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    lines = _lines(spark)
    for name in ["d3", "d2", "d1"]:
        store.load(lines.filter(F.col("file_name") == name))
    sessions, _, commands = _stored(store)
    expected_sessions, _, expected_commands = _expected(spark)
    assert sessions == expected_sessions and commands == expected_commands


def test_stop_between_writes(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))

    def stop(table):
        if table == "login_attempts":
            raise StopLoad(table)

    with pytest.raises(StopLoad):
        store.load(_lines(spark), on_written=stop)
    # The stopped write left files that no reader sees.
    assert store.unused_folders()
    assert store.login_attempts().count() == 0
    store.load(_lines(spark))
    assert _stored(store) == _expected(spark)


def test_merged_files_hold_the_same_rows(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    lines = _lines(spark)
    for name in ("d1", "d2"):
        store.load(lines.filter(F.col("file_name") == name))
    before, files, reader = _stored(store), store.data_files("opens"), store.commands()

    def stop(table):
        raise StopLoad(table)

    with pytest.raises(StopLoad):
        store.compact(on_written=stop)
    assert _stored(store) == before
    assert store.compact() and _stored(store) == before
    assert store.data_files("opens") < files
    assert _rows(reader) == before[2]  # who began to read before the merge may finish
    assert not store.compact() and _stored(store) == before
    store.remove_unused()
    assert not store.unused_folders() and _stored(store) == before
    # A late close still reaches its session, and repeats add nothing.
    store.load(lines)
    assert _stored(store) == _expected(spark)


def test_orphan_close_waits_for_its_connect(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    lines = _lines(spark)
    store.load(lines.filter(F.col("file_name") == "d1"))
    assert [r.session_id for r in store.orphan_closes().collect()] == ["s1"]
    store.load(lines.filter(F.col("file_name") == "d2"))
    assert store.orphan_closes().count() == 0


def test_later_loads_take_few_passes(spark, tmp_path):
    """A load's tables are written together, and loads of other days are left alone."""
    store = EventStore(spark, str(tmp_path / "store"))
    lines = _lines(spark)
    for day in ("03", "04", "05"):
        store.load(lines.withColumn("line", F.replace("line", F.lit("2026-03-02"), F.lit(f"2026-03-{day}"))))
    spark.sparkContext.setJobGroup("later-load", "")
    try:
        store.load(lines)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("later-load")) < 18
    assert store.login_attempts().count() == 4


def test_rows_of_no_day_are_stored_once(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    # A made-up login whose time can't be read.
    line = '{"eventid":"cowrie.login.failed","session":"s1","timestamp":"yesterday","username":"root","password":"x"}'
    for name in ("d1", "d2"):
        store.load(spark.createDataFrame([(name, 1, line)], "file_name string, line_no bigint, line string"))
    assert store.login_attempts().count() == 1
