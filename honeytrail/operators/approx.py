"""Approximate answers with stated error bounds, for logs too large to count exactly.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation, well inside a 5% bound; the sketch depends on
the values' hashes only, so row order and partitioning do not change it.
Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).  The
frequent-command report uses a Misra-Gries summary per partition: at most
``counters`` strings are held per task, whatever the data size.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.text import credential_pair
from honeytrail.functions.time import utc_day

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_unique_ips(sessions: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL source addresses."""
    return sessions.agg(F.approx_count_distinct("src_ip", DISTINCT_RSD).alias("estimate"))


def approx_unique_credential_pairs(logins: DataFrame) -> DataFrame:
    """Estimated distinct ``username:password`` strings (a NULL part makes no pair)."""
    pair = credential_pair(F.col("username"), F.col("password"))
    return logins.agg(F.approx_count_distinct(pair, DISTINCT_RSD).alias("estimate"))


def approx_daily_unique_ips(sessions: DataFrame) -> DataFrame:
    """Exact sessions and estimated distinct addresses per UTC start day."""
    valid = sessions.filter(F.col("src_ip").isNotNull() & F.col("start_time").isNotNull())
    return valid.groupBy(utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.greatest(F.approx_count_distinct("src_ip", DISTINCT_RSD), F.lit(1)).alias("ips_estimate"),
    )


def approx_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-NULL session durations."""
    values = sessions.agg(F.percentile_approx("duration_ms", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    zipped = values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z"))
    # percentile_approx gives NULL (not an array) on empty input.
    empty = values.select(F.explode(qs).alias("q"), F.lit(None).cast("double").alias("value")).where(
        F.col("v").isNull()
    )
    return zipped.select(F.col("z.q").alias("q"), F.col("z.value").alias("value")).unionByName(empty)


def approx_top_commands(commands: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most frequent commands from a sketch that tracks ``tracked`` strings at most.

    An estimate is off by less than ``4 / tracked`` of all rows, 0.04% by default.
    """
    top = commands.agg(F.expr(f"approx_top_k(command, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("command"), F.col("count").alias("estimate"))
