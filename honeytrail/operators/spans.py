"""Distinct addresses and credential pairs of any span of days, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.functions import credential_pair, utc_day

# Base-2 logarithm of a sketch's size; the standard error is 0.8%.
PRECISION = 14


def daily_summaries(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """``day, ips, pairs``: sketches of the addresses and credential pairs of each UTC day."""
    seen = sessions.select(utc_day(F.col("start_time")).alias("day"), F.col("src_ip").alias("ip"), F.lit(None).cast("string").alias("pair"))
    tried = logins.select(utc_day(F.col("timestamp")).alias("day"), F.lit(None).cast("string").alias("ip"), credential_pair(F.col("username"), F.col("password")).alias("pair"))
    return seen.unionByName(tried).filter("day IS NOT NULL").groupBy("day").agg(
        F.hll_sketch_agg("ip", PRECISION).alias("ips"), F.hll_sketch_agg("pair", PRECISION).alias("pairs"))


def unique_counts(summaries: DataFrame) -> DataFrame:
    """Estimates for every pair of a first and a last day, from one summary per day.

    A span's sketch is that of the span one day shorter joined with one more day.
    """
    spans = summaries.select(F.col("day").alias("first_day")).join(summaries.withColumnRenamed("day", "last_day"), F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_day", "last_day", *[
        F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).cast("double").alias(f"{name}_estimate") for name in ("ips", "pairs")])
