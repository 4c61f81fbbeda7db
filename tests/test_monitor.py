"""Raw log files: numbered lines, and panels that a restarted monitor keeps current."""

import json

from honeytrail.operators.export import panels
from honeytrail.operators import events as ev
from honeytrail.sources import read_log_files


def test_lines_are_numbered_as_written(spark, tmp_path):
    """Made-up files with every kind of line end, undecodable bytes and odd names, read in many parts."""
    folder = tmp_path / "logs" / "a b+c%20é" / "var"
    folder.mkdir(parents=True)
    (folder / "log.1").write_bytes(b"one\r\ntwo\rthree\n\n\xff\xfe five\nlast")
    (folder / "log.2").write_text("".join(f"line {i}\n" for i in range(5000)))
    (folder / "empty").write_text("")
    part = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = {}
        for r in read_log_files(spark, str(tmp_path / "logs"), str(tmp_path / "logs")).collect():
            found.setdefault(r.file_name, {})[r.line_no] = r.line
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    assert found["a b+c%20é/var/log.1"] == dict(enumerate(["one", "two", "three", "", "�� five", "last"], 1))
    assert found["a b+c%20é/var/log.2"] == {i + 1: f"line {i}" for i in range(5000)}
    assert len(found) == 2


def _file(sensor, day, count):
    """A made-up daily log: sessions from a few addresses, each with a login, and one re-sent line."""
    lines = []
    for i in range(count):
        at = {"session": f"{sensor}{day}{i}", "timestamp": f"2026-03-{day:02}T10:{i:02}:00Z"}
        lines += [{"eventid": ev.CONNECT, "src_ip": f"10.0.0.{i % 4}", **at}, {"eventid": ev.LOGIN_FAILED, "username": "root", "password": str(i % 3), **at}]
    return "".join(json.dumps(line) + "\n" for line in [*lines, lines[0]]) + "not json\n"
