"""The whole monitor, kept running: raw log files in, current dashboard panels out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from honeytrail.plans.refresh import refresh
from honeytrail.sources.geo_service import Service
from honeytrail.sources.tables import number_lines, placed_lines
from honeytrail.streaming.live import DEFAULT_INTERVAL, run_stream


def watch_sensors(
    spark: SparkSession,
    logs: str,
    service: DataFrame | Service,
    root: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the finished JSON Lines files below ``logs`` and keep the panels in ``<root>/panels`` current.

    Each round loads the new files into the stored tables, asks ``service`` for the addresses that have
    no location yet, and replaces the panels.  It runs once over what is there (``available_now``) or on
    an interval until stopped.  A round that stopped halfway is repeated when the monitor starts again;
    nothing is lost or counted twice, because loads, lookups and panels can all be repeated.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = placed_lines(reader.text(logs)).writeStream.foreachBatch(lambda batch, _: refresh(spark, number_lines(batch, logs), service, root) and None)
    return run_stream(writer, os.path.join(root, "checkpoint"), available_now, interval)
