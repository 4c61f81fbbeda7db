"""Sensor network reports over small logs made up for the tests, with answers worked out by hand."""

import json
import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from honeytrail.functions import decimal_number, parse_event_time
from honeytrail.operators import approx, campaigns


def at(text: str) -> str:
    """A time on one March day, or on ``day+time``."""
    day, _, clock = text.rpartition("+")
    return f"2026-03-{day or '05'}T{clock}:00Z"


@pytest.fixture(scope="module")
def log(spark):
    def make(*rows):
        lines = [(f"{sensor}/log.2026-03-05", i, json.dumps({"eventid": f"cowrie.{kind}", "session": session, "timestamp": at(time), **more}))
                 for i, (sensor, kind, session, time, more) in enumerate(rows)]
        return spark.createDataFrame(lines + [(f, i + 1000, line) for f, i, line in lines], "file_name string, line_no bigint, line string")

    return make


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def utc(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, minute)


def test_numbers_and_times_are_read_strictly(spark):
    texts = ["6.50", "1e3", "-2", ".5", "7.", "NaN", "inf", "12d", "0x1p3", "", " 1", "1\n", "n/a", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number(F.col("t"))).collect()
    assert [r[0] for r in found] == [6.5, 1000.0, -2.0, 0.5, 7.0] + [None] * 9
    times = ["2026-03-05T01:00:00Z", "2026-03-05T01:00:00Z\n", "2026-03-05T01:00:00", "2026-03-05T01:00:00+02:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(parse_event_time(F.col("t")).cast("string")).collect()
    assert [r[0] for r in found] == ["2026-03-05 01:00:00", None, None, "2026-03-04 23:00:00"]


def test_sessions_take_one_scan(spark, data_dir):
    from honeytrail.plans.reports import build_sessions

    plan = build_sessions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_fleet_tiers(spark):
    counts = {"lead": [30], "tied": [30], "main": [10, 10, 11], "other": [20, 14], "noise": [4, 1]}
    ips = [(f"{name}-{i}", n) for name, own in counts.items() for i, n in enumerate(own)]
    sessions = spark.createDataFrame([(ip, utc(5, 1)) for ip, n in ips for _ in range(n)], "src_ip string, start_time timestamp")
    geo = spark.createDataFrame([(ip, "Org") for ip, _ in ips], "ip string, org string")
    assert rows(campaigns.fleet_tiers(sessions, geo)) == [
        ("Org", "lead", 1, 30, 30), ("Org", "main", 3, 10, 11), ("Org", "noise", 2, 1, 4), ("Org", "secondary", 3, 14, 30)]


def test_top_commands_stay_within_their_error(spark):
    commands = spark.range(60_000).select(F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 5 == 0, "").otherwise(
        F.concat(F.lit("c"), F.floor(F.sqrt(F.col("id"))) % 200 * (F.col("id") % 3))).alias("command"))
    exact = dict(commands.groupBy("command").count().collect())
    found = approx.approx_top_commands(commands)
    assert not any(word in found._jdf.queryExecution().executedPlan().toString() for word in ("Python", "Pandas"))
    found = dict(found.collect())
    assert len(found) == 10 and None in found and "" in found
    assert all(abs(exact[command] - n) <= 300 for command, n in found.items())
