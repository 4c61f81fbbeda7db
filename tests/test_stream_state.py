import os

from honeytrail.streaming import read_sessions, stream_sessions


def test_a_micro_batch_saves_only_what_it_changed(spark, tmp_path):
    """The checkpoint receives changelogs of the state, not a copy of its files after every micro-batch."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "cp"))
    for day in (1, 2):
        # A log line made up for the test.
        line = f'{{"eventid":"cowrie.session.connect","session":"s{day}","src_ip":"10.0.0.{day}","timestamp":"2026-03-0{day}T00:00:00Z"}}'
        spark.createDataFrame([(f"d{day}", 1, line)], "file_name string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(source)
        stream_sessions(spark, source, out, checkpoint)
    saved = [name for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names]
    assert [name for name in saved if name.endswith(".changelog")]
    assert not [name for name in saved if name.endswith(".sst")]
    assert {row.session_id for row in read_sessions(spark, out).collect()} == {"s1", "s2"}
