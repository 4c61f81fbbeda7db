"""Readers for the honeypot log, the geolocation answers and the lookup tables."""

from honeytrail.sources.tables import read_table, read_log_lines, read_log_files
from honeytrail.sources.log import parse_log_lines, parse_events, skipped_lines

__all__ = ["read_table", "read_log_lines", "read_log_files", "parse_log_lines", "parse_events"]
