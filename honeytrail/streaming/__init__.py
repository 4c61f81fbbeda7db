"""Structured Streaming jobs that keep the stored tables and panels current as log files arrive."""
from honeytrail.streaming.live import (
    latest,
    log_line_stream,
    read_attempts,
    read_attempts_over_time,
    read_new_ip_alerts,
    read_sessions,
    stream_attempts,
    stream_attempts_over_time,
    stream_attempts_watermarked,
    stream_ingest,
    stream_new_ip_alerts,
    stream_sessions,
    stream_skipped_lines,
    stream_tag_commands,
)
from honeytrail.streaming.monitor import watch_sensors

__all__ = [
    "latest",
    "log_line_stream",
    "read_attempts",
    "read_attempts_over_time",
    "read_new_ip_alerts",
    "read_sessions",
    "stream_attempts",
    "stream_attempts_over_time",
    "stream_attempts_watermarked",
    "stream_ingest",
    "stream_new_ip_alerts",
    "stream_sessions",
    "stream_skipped_lines",
    "stream_tag_commands",
    "watch_sensors",
]
