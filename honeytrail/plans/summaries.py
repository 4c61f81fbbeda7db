"""Stored daily summaries, and what they answer without the log."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.functions import parse_event_time, utc_day
from honeytrail.operators import spans
from honeytrail.plans.ingest import file_names
from honeytrail.plans.store import EventStore, Ledger
from honeytrail.sources import parse_events, read_log_lines
from honeytrail.sources.scratch import scratch_folder


class DailySummaries:
    """Sketches of each day's addresses and credential pairs under ``root``; the newest one of a day counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = Ledger(spark, root)

    def table(self) -> DataFrame:
        """``day, ips, pairs``, one row per day."""
        schema = "day string, ips binary, pairs binary, number bigint"
        paths = [os.path.join(self.root, folder) for folder in self.ledger.folders()]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.groupBy("day").agg(F.max_by(F.struct("ips", "pairs"), "number").alias("s")).select("day", "s.*")

    def update(self, store: EventStore, lines: DataFrame) -> None:
        """Summarise anew the days that newly loaded lines tell of, however late they came."""
        days = parse_events(lines).select(utc_day(parse_event_time(F.col("timestamp"))).alias("day")).distinct()
        number = self.ledger.next_number()
        folder = f"days-{number:08d}-{uuid.uuid4().hex[:8]}"
        touched = spans.daily_summaries(store.sessions(), store.login_attempts()).join(days, "day", "left_semi")
        touched.withColumn("number", F.lit(number).cast("bigint")).write.parquet(os.path.join(self.root, folder))
        self.ledger.add(folder)


def unique_counts_any_span(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct addresses and credential pairs of every span of days, from summaries kept by two loads."""
    base = root or scratch_folder(spark, "spans")
    store, summaries = EventStore(spark, os.path.join(base, "store")), DailySummaries(spark, os.path.join(base, "days"))
    lines = read_log_lines(spark, folder)
    names = file_names(lines)
    for part in (names[: len(names) // 2], names[len(names) // 2 :]):
        new = lines.filter(F.col("file_name").isin(part))
        store.load(new)
        summaries.update(store, new)
    return spans.unique_counts(summaries.table())
