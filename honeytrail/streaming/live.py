"""Structured Streaming jobs over log files as they arrive.

The source is a folder that receives finished log files, each a Parquet file
of ``file_name, line_no, line`` rows (one file per sensor file).  Every job
checkpoints its offsets and state under ``checkpoint`` and can run once over
what is there (``available_now=True``) or on a fixed interval; stopping and
starting it again resumes from the checkpoint.

No job drops an event for lateness.  Stateful results are kept in Spark's
state store and written as a changelog (each updated key with its batch id);
:func:`latest` reads the changelog back as one row per key.  A replayed
micro-batch rewrites identical rows, so the read side stays exact.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from honeytrail.functions import parse_event_time, utc_day
from honeytrail.functions.jsonl import skip_reason, strict_event_struct
from honeytrail.operators import events as ev
from honeytrail.operators import techniques
from honeytrail.plans.store import EventStore
from honeytrail.sources import parse_events
from honeytrail.sources.tables import LOG_LINE_COLUMNS

LOG_LINE_SCHEMA = "file_name string, line_no bigint, line string"

DEFAULT_INTERVAL = "9 minutes"
# State lives in RocksDB on the executors' disks, so it may outgrow their memory.  A micro-batch saves the keys that it
# changed, not files of the whole store, doesn't look keys up just to count them, and all partitions of an executor share
# one bounded cache.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def log_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming log lines from the Parquet files of ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*LOG_LINE_COLUMNS)


def run_stream(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    for setting, value in STATE_STORE.items():
        SparkSession.active().conf.set(setting, value)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """One row per key from a changelog folder: the row of the highest batch id."""
    log = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_last"))
    return best.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


# Whole load into stored tables


def stream_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load each micro-batch of whole files into the stored tables of :class:`EventStore`.

    The store's loads append only new keys and record their commits, so a
    micro-batch replayed after a restart adds nothing twice.
    """
    store = EventStore(spark, root)
    lines = log_line_stream(spark, source, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, _: store.load(batch))
    return run_stream(writer, checkpoint, available_now, interval)


# Sessions held in state


SESSION_STATE_SCHEMA = (
    "session_id string, anon_ip string, anon_ts string, first_connect struct<file_name:string, line_no:bigint,"
    " src_ip:string, timestamp:string>, last_close struct<file_name:string, line_no:bigint, timestamp:string,"
    " duration:string>"
)
SESSION_KEYS = ["session_id", "anon_ip", "anon_ts"]


def session_state(lines: DataFrame) -> DataFrame:
    """Per session: its first connect and last close in line order (streaming aggregation)."""
    return ev.session_state(parse_events(lines, [ev.CONNECT, ev.CLOSED]))


def stream_sessions(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-session state across micro-batches and write its changes to ``out``."""
    state = session_state(log_line_stream(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(_changelog_writer(out))
    return run_stream(writer, checkpoint, available_now, interval)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    return ev.sessions_from_state(latest(spark, out, SESSION_KEYS, SESSION_STATE_SCHEMA))


# Login attempts held in state


ATTEMPT_STATE_SCHEMA = (
    "session string, username string, password string, timestamp string,"
    " first struct<file_name:string, line_no:bigint, eventid:string>"
)
ATTEMPT_KEYS = ["session", "username", "password", "timestamp"]


def attempt_state(lines: DataFrame) -> DataFrame:
    """Per attempt key: its first login event in line order (streaming aggregation)."""
    logins = parse_events(lines, [ev.LOGIN_SUCCESS, ev.LOGIN_FAILED])
    return logins.groupBy(*ATTEMPT_KEYS).agg(F.min(ev.line_order("eventid")).alias("first"))


def attempts_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("session").alias("session_id"),
        "username",
        "password",
        F.when(F.col("first.eventid") == F.lit(ev.LOGIN_SUCCESS), 1).otherwise(0).alias("success"),
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        F.col("timestamp").alias("ts_raw"),
    )


def stream_attempts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the first event of every attempt key in state and write its changes to ``out``."""
    state = attempt_state(log_line_stream(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(_changelog_writer(out))
    return run_stream(writer, checkpoint, available_now, interval)


def read_attempts(spark: SparkSession, out: str) -> DataFrame:
    return attempts_from_state(latest(spark, out, ATTEMPT_KEYS, ATTEMPT_STATE_SCHEMA))


# Attempts per day


def stream_attempts_over_time(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Attempts per UTC day: attempt keys deduplicated in state, then counted per day.

    No watermark, so a late attempt still counts and the key state is kept.
    """
    logins = parse_events(log_line_stream(spark, source, max_files_per_trigger), [ev.LOGIN_SUCCESS, ev.LOGIN_FAILED])
    unique = logins.dropDuplicates(ATTEMPT_KEYS)
    daily = unique.groupBy(utc_day(parse_event_time(F.col("timestamp"))).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts")
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(_changelog_writer(out))
    return run_stream(writer, checkpoint, available_now, interval)


def read_attempts_over_time(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, ["day"], "day string, attempts bigint").orderBy(F.col("day").asc_nulls_first())


def stream_attempts_watermarked(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    watermark: str = "2 days",
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Attempts per one-day event-time window, with a watermark that bounds state.

    Attempts older than the watermark when they arrive are dropped, and a
    window's row is written once, when the watermark passes its end.  Attempt
    keys are deduplicated within the watermark.
    """
    logins = parse_events(log_line_stream(spark, source, max_files_per_trigger), [ev.LOGIN_SUCCESS, ev.LOGIN_FAILED])
    timed = logins.withColumn("event_time", parse_event_time(F.col("timestamp"))).filter(
        F.col("event_time").isNotNull()
    )
    unique = timed.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(ATTEMPT_KEYS)
    windows = unique.groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("attempts"))
    result = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "attempts"
    )
    writer = result.writeStream.outputMode("append").format("parquet").option("path", out)
    return run_stream(writer, checkpoint, available_now, interval)


# Append-only outputs


def stream_tag_commands(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new command's matching ATT&CK rules to the Parquet folder ``out``.

    Command keys are deduplicated in state, so a command line repeated in a
    later micro-batch is tagged once; the file sink is exactly-once on replay.
    """
    commands = parse_events(log_line_stream(spark, source, max_files_per_trigger), [ev.COMMAND_INPUT])
    unique = commands.dropDuplicates(["session", "input", "timestamp"]).select(
        F.col("session").alias("session_id"), F.col("input").alias("command"), F.col("timestamp").alias("ts_raw")
    )
    tagged = techniques.tag_commands(unique, rules).select(
        "session_id", "command", "ts_raw", "signature", "technique_id", "tactic"
    )
    writer = tagged.writeStream.outputMode("append").format("parquet").option("path", out)
    return run_stream(writer, checkpoint, available_now, interval)


def stream_skipped_lines(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every line that is not one strict JSON object, with its reason, to ``out``."""
    lines = log_line_stream(spark, source, max_files_per_trigger)
    bad = lines.filter(strict_event_struct(F.col("line")).isNull()).select(
        "file_name", "line_no", skip_reason(F.col("line")).alias("reason"), "line"
    )
    writer = bad.writeStream.outputMode("append").format("parquet").option("path", out)
    return run_stream(writer, checkpoint, available_now, interval)


# First sight of an address


def stream_new_ip_alerts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Session state as in :func:`stream_sessions`, plus an alert on an address's first sight.

    Each micro-batch appends the changed sessions to ``out``/state and, for
    source addresses of those sessions that were never alerted, one alert row
    to ``out``/alerts.  Alerts are checked against the stored alerts first, so
    a replayed micro-batch alerts no one twice.
    """
    state = session_state(log_line_stream(spark, source, max_files_per_trigger))
    state_path, alerts_path = os.path.join(out, "state"), os.path.join(out, "alerts")
    write_state = _changelog_writer(state_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_state(batch, batch_id)
        opened = ev.sessions_from_state(batch).filter(F.col("src_ip").isNotNull())
        seen = opened.groupBy(F.col("src_ip").alias("ip")).agg(F.min("start_time").alias("first_start"))
        try:
            fresh = seen.join(spark.read.schema("ip string").parquet(alerts_path), "ip", "left_anti")
        except AnalysisException:
            fresh = seen
        fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(alerts_path)
        batch.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(write)
    return run_stream(writer, checkpoint, available_now, interval)


def read_new_ip_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per source address, as everything seen so far tells it.

    ``first_start`` is the address's earliest start.  ``sessions_at_alert`` counts the sessions that
    it opened in the first file that holds any, whatever files shared a micro-batch.
    """
    alerted = spark.read.schema("ip string").parquet(os.path.join(out, "alerts")).distinct()
    state = latest(spark, os.path.join(out, "state"), SESSION_KEYS, SESSION_STATE_SCHEMA)
    opened = state.select("first_connect.*").filter("src_ip IS NOT NULL")
    per_file = opened.groupBy(F.col("src_ip").alias("ip"), "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(parse_event_time(F.col("timestamp"))).alias("start"))
    return per_file.join(alerted, "ip").groupBy("ip").agg(
        F.min("start").alias("first_start"), F.min_by("n", "file_name").alias("sessions_at_alert"))


__all__ = [
    "log_line_stream",
    "latest",
    "stream_ingest",
    "stream_sessions",
    "read_sessions",
    "stream_attempts",
    "read_attempts",
    "stream_attempts_over_time",
    "read_attempts_over_time",
    "stream_attempts_watermarked",
    "stream_tag_commands",
    "stream_skipped_lines",
    "stream_new_ip_alerts",
    "read_new_ip_alerts",
]
