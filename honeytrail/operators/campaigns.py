"""Campaign, fleet and spike analyses over sessions, logins and geolocation.

Each analysis first reduces the events to one row per (address, day) or
(day, hour) with a partial aggregate, so windows and joins afterwards work on
small, bounded inputs: a burst from one address is a single counted row by
the time it reaches a window or the geolocation join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.functions.time import utc_date, utc_day, utc_hour
from honeytrail.operators.joins import attach_scalars, join_dimension
from honeytrail.operators.reports import attempts_over_time, top_k


def _org_rows(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Sessions counted per (address, UTC start date), joined to orgs that are neither NULL nor empty."""
    per_ip_day = (
        sessions.filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip", utc_date(F.col("start_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orgs = ip_geo.select(F.col("ip").alias("src_ip"), "org").filter(
        F.col("org").isNotNull() & (F.col("org") != F.lit(""))
    )
    return join_dimension(per_ip_day, orgs, "src_ip", "inner")


def org_profile(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Per org: sessions, addresses, active days and the busiest address's share of sessions."""
    rows = _org_rows(sessions, ip_geo)
    per_ip = rows.groupBy("org", "src_ip").agg(F.sum("n").alias("s"))
    per_org = per_ip.groupBy("org").agg(
        F.sum("s").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("ips"),
        F.max("s").alias("top"),
    )
    days = rows.groupBy("org").agg(F.count_distinct("day").alias("active_days"))
    return per_org.join(days, "org").select(
        "org", "sessions", "ips", "active_days", (F.col("top") / F.col("sessions")).alias("top_ip_share")
    )


def fleet_tiers(
    sessions: DataFrame, ip_geo: DataFrame, tolerance: int = 1, min_ips: int = 3, noise_max: int = 4
) -> DataFrame:
    """Split each org's addresses into lead, main, secondary and noise tiers by session count.

    Noise: at most ``noise_max`` sessions.  Lead: busiest of the rest, lowest
    address on ties.  Main: among the rest, the band ``[b, b + tolerance]``
    holding most addresses (highest ``b`` on ties), if it holds ``min_ips``.
    Secondary: everything else.  Only counts matter, so addresses with one count are merged first and
    windows run over the distinct counts of an org, not over its addresses.
    """
    per_ip = _org_rows(sessions, ip_geo).groupBy("org", "src_ip").agg(F.sum("n").alias("c"))
    counts = per_ip.groupBy("org", "c").agg(F.count(F.lit(1)).alias("n"))
    noise = counts.filter(F.col("c") <= noise_max).withColumn("tier", F.lit("noise"))
    busy = counts.filter(F.col("c") > noise_max).withColumn("top", F.max("c").over(Window.partitionBy("org")))
    is_top = F.col("c") == F.col("top")
    lead = busy.filter(is_top).select("org", "c", F.lit(1).cast("bigint").alias("n"), F.lit("lead").alias("tier"))
    rest = busy.select("org", "c", F.when(is_top, F.col("n") - 1).otherwise(F.col("n")).alias("n")).filter("n > 0")
    band = F.sum("n").over(Window.partitionBy("org").orderBy("c").rangeBetween(0, tolerance))
    best = F.max(F.struct(F.col("band"), F.col("c"))).over(Window.partitionBy("org"))
    in_main = (F.col("best.band") >= min_ips) & F.col("c").between(F.col("best.c"), F.col("best.c") + tolerance)
    others = rest.withColumn("band", band).withColumn("best", best).select(
        "org", "c", "n", F.when(in_main, F.lit("main")).otherwise(F.lit("secondary")).alias("tier"))
    tiers = noise.unionByName(lead).unionByName(others)
    return tiers.groupBy("org", "tier").agg(
        F.sum("n").alias("ips"),
        F.min("c").cast("bigint").alias("min_sessions"),
        F.max("c").cast("bigint").alias("max_sessions"),
    )


def first_seen(sessions: DataFrame) -> DataFrame:
    """Each address's first UTC day and its day number counted from the collection's first day."""
    firsts = (
        sessions.filter(F.col("src_ip").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.col("src_ip").alias("ip"))
        .agg(F.min("start_time").alias("first_ts"))
        .select("ip", utc_date(F.col("first_ts")).alias("first_day"))
    )
    # One row: the collection's first day.
    origin = firsts.agg(F.min("first_day").alias("origin"))
    return attach_scalars(firsts, origin).select(
        "ip", "first_day", (F.datediff("first_day", "origin") + 1).alias("collection_day")
    )


def new_ips_per_day(seen: DataFrame) -> DataFrame:
    """Addresses whose first day it is, per first day."""
    return seen.groupBy("first_day", "collection_day").agg(F.count(F.lit(1)).alias("new_ips"))


def spike_days(logins: DataFrame, n: int = 1) -> DataFrame:
    """The busiest days by attempts with their ratio to the median day."""
    days = attempts_over_time(logins).filter(F.col("day").isNotNull())
    median = days.agg(F.median("attempts").alias("median"))
    ranked = top_k(days, ["day"], n, count_col="attempts")
    return attach_scalars(ranked, median).select("day", "attempts", (F.col("attempts") / F.col("median")).alias("ratio_to_median"))


def spike_sources(sessions: DataFrame, ip_geo: DataFrame, days: DataFrame, n: int = 2) -> DataFrame:
    """On each given day, the top ``n`` addresses by sessions, their share of the day and cumulative share."""
    wanted = days.select("day").distinct()
    on_days = sessions.select("src_ip", utc_day(F.col("start_time")).alias("day")).join(wanted, "day", "left_semi")
    per_ip = on_days.groupBy("day", "src_ip").agg(F.count(F.lit(1)).alias("sessions"))
    totals = per_ip.groupBy("day").agg(F.sum("sessions").alias("total"))
    order = Window.partitionBy("day").orderBy(F.col("sessions").desc(), F.col("src_ip").asc())
    ranked = (
        per_ip.filter(F.col("src_ip").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .join(totals, "day")
        .withColumn("share", F.col("sessions") / F.col("total"))
    )
    cumulative = F.sum("share").over(
        Window.partitionBy("day").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    orgs = ip_geo.select(F.col("ip").alias("src_ip"), "org")
    return join_dimension(ranked.withColumn("cumulative_share", cumulative), orgs, "src_ip", "left").select(
        "day", F.col("src_ip").alias("ip"), "org", "sessions", "share", "cumulative_share"
    )


def hourly_counts(logins: DataFrame) -> DataFrame:
    """Attempts and successes per UTC day and hour, over attempts with a timestamp."""
    valid = logins.filter(F.col("timestamp").isNotNull())
    return valid.groupBy(utc_day(F.col("timestamp")).alias("day"), utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success") == 1).alias("successes")
    )


def densest_window(logins: DataFrame, hours: int = 12) -> DataFrame:
    """Per day, the run of up to ``hours`` clock hours with the most attempts, never crossing midnight."""
    hourly = hourly_counts(logins)
    span = Window.partitionBy("day").orderBy("hour").rangeBetween(0, hours - 1)
    windows = hourly.select(
        "day",
        F.col("hour").alias("start_hour"),
        F.sum("attempts").over(span).alias("attempts"),
        F.sum("attempts").over(Window.partitionBy("day")).alias("total"),
    )
    best = windows.withColumn(
        "rn",
        F.row_number().over(Window.partitionBy("day").orderBy(F.col("attempts").desc(), F.col("start_hour").asc())),
    ).filter(F.col("rn") == 1)
    return best.select(
        "day", "start_hour", F.col("attempts").cast("bigint").alias("attempts"), (F.col("attempts") / F.col("total")).alias("share")
    )


def collection_overview(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Collection span in UTC days (inclusive) and the distinct countries of session addresses."""
    span = sessions.agg(
        utc_date(F.min("start_time")).alias("first_day"), utc_date(F.max("start_time")).alias("last_day")
    )
    ips = sessions.select(F.col("src_ip").alias("ip")).filter(F.col("ip").isNotNull()).distinct()
    countries = ip_geo.join(ips, "ip", "left_semi").agg(F.count_distinct("country").alias("countries"))
    return attach_scalars(span, countries).select(
        "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "countries"
    )


def country_daily_sessions(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Sessions and distinct addresses per UTC start day and country."""
    per_ip_day = (
        sessions.filter(F.col("src_ip").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("src_ip", utc_day(F.col("start_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    geo = ip_geo.select(F.col("ip").alias("src_ip"), "country").filter(F.col("country").isNotNull())
    joined = join_dimension(per_ip_day, geo, "src_ip", "inner")
    return joined.groupBy("day", "country").agg(
        F.sum("n").cast("bigint").alias("sessions"), F.count_distinct("src_ip").alias("ips")
    )
