"""Geolocation of source addresses.

Answers of the lookup service arrive as rows of ``query, status, ...,
hosting, batch_no, fetched_at``.  Only exact ``success`` answers become
``ip_geo`` rows.  The dimension grows with the number of distinct source
addresses, not with the log, so joins against it may broadcast; the size check
lives in :func:`honeytrail.operators.joins.join_dimension`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.operators.joins import join_dimension

GEO_COLUMNS = ["ip", "country", "country_code", "city", "isp", "org", "is_hosting"]
GEO_VALUE_COLUMNS = ["country", "country_code", "city", "isp", "org", "is_hosting"]


def normalize_geo(responses: DataFrame) -> DataFrame:
    """Successful answers as ``ip_geo`` rows, with ``batch_no`` and ``fetched_at`` carried."""
    ok = responses.filter(F.col("status") == F.lit("success"))
    return ok.select(
        F.col("query").alias("ip"),
        "country",
        F.col("countryCode").alias("country_code"),
        "city",
        "isp",
        "org",
        F.when(F.col("hosting"), 1).otherwise(0).alias("is_hosting"),
        "batch_no",
        "fetched_at",
    )


def _pick_answer(normalized: DataFrame, latest: bool) -> DataFrame:
    """One answer per ip: the earliest or the latest by (fetched_at, batch_no)."""
    order = F.struct("fetched_at", "batch_no", *GEO_VALUE_COLUMNS)
    pick = F.max(order) if latest else F.min(order)
    chosen = normalized.groupBy("ip").agg(pick.alias("a"))
    return chosen.select("ip", *[F.col(f"a.{c}").alias(c) for c in GEO_VALUE_COLUMNS])


def session_ips(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL source addresses of a sessions table, as ``ip``."""
    return sessions.select(F.col("src_ip").alias("ip")).filter(F.col("ip").isNotNull()).distinct()


def resolve_geo(sessions: DataFrame, responses: DataFrame) -> DataFrame:
    """The geolocation table an enrichment run ends with.

    Pending addresses are asked batch by batch in answer order; the first
    success stores the row and the address is never asked again, so the table
    holds each session address's earliest successful answer.  Addresses not
    in sessions are not stored.
    """
    answers = normalize_geo(responses).join(session_ips(sessions), "ip", "left_semi")
    return _pick_answer(answers, latest=False)


def upsert_geo(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new addresses and replace the whole row of known ones.

    ``updates`` holds :func:`normalize_geo` rows; the latest answer per ip by
    (``fetched_at``, ``batch_no``) wins, NULL values included.
    """
    newest = _pick_answer(updates, latest=True)
    kept = stored.select(*GEO_COLUMNS).join(newest.select("ip"), "ip", "left_anti")
    return kept.unionByName(newest.select(*GEO_COLUMNS))


def latest_geo(normalized: DataFrame) -> DataFrame:
    """One row per ip from its latest answer, as if every answer were applied in time order."""
    return _pick_answer(normalized, latest=True)


def pending_ips(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Distinct non-NULL session addresses with no geolocation row."""
    return session_ips(sessions).join(ip_geo.select("ip"), "ip", "left_anti")


def sessions_with_geo(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Sessions joined to their address's geolocation row; unresolved and NULL addresses drop out."""
    geo = ip_geo.select(F.col("ip").alias("src_ip"), *GEO_VALUE_COLUMNS)
    return join_dimension(sessions, geo, "src_ip", "inner").select(*sessions.columns, *GEO_VALUE_COLUMNS)


def enrichment_report(sessions: DataFrame, responses: DataFrame) -> DataFrame:
    """Addresses needing a lookup (from an empty geo table) and those that got any answer."""
    ips = session_ips(sessions)
    answered = responses.select(F.col("query").alias("ip")).distinct().withColumn("answered", F.lit(True))
    flagged = ips.join(answered, "ip", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("answered").isNotNull()).alias("looked_up"),
    )


def geo_retry_list(responses: DataFrame) -> DataFrame:
    """Addresses whose every answer failed, with attempts and the latest failure."""
    per_ip = responses.groupBy(F.col("query").alias("ip")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == F.lit("success")).alias("successes"),
        F.max(F.struct("fetched_at", "batch_no", "message")).alias("last"),
    )
    return per_ip.filter(F.col("successes") == 0).select(
        "ip", "attempts", F.col("last.message").alias("last_message"), F.col("last.fetched_at").alias("last_tried")
    )


def geo_changes(normalized: DataFrame) -> DataFrame:
    """Consecutive successful answers for one ip whose values differ, with the changed columns."""
    order = Window.partitionBy("ip").orderBy("fetched_at", "batch_no")
    prev = normalized.select(
        "ip",
        "fetched_at",
        *GEO_VALUE_COLUMNS,
        F.lag("fetched_at").over(order).alias("old_fetched_at"),
        F.lag(F.struct(*GEO_VALUE_COLUMNS)).over(order).alias("old"),
    ).filter(F.col("old").isNotNull())
    changed = F.filter(
        F.array(
            *[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(GEO_VALUE_COLUMNS)]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        prev.select("ip", "old_fetched_at", F.col("fetched_at").alias("new_fetched_at"), changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def geo_coverage(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Share of sessions and of distinct addresses that have a geolocation row."""
    located = ip_geo.select(F.col("ip").alias("src_ip"), F.lit(True).alias("located"))
    flagged = join_dimension(sessions.select("src_ip"), located, "src_ip", "left")
    per_ip = flagged.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"), F.max("located").alias("located"))
    totals = per_ip.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("located"), F.col("n"))), F.lit(0)).alias("located_sessions"),
        F.count("src_ip").alias("ips"),
        F.count_if(F.col("src_ip").isNotNull() & F.col("located")).alias("located_ips"),
    )
    return totals.select(
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("located_sessions").cast("bigint").alias("located_sessions"),
        "ips",
        "located_ips",
        F.try_divide(F.col("located_sessions").cast("double"), F.col("sessions")).alias("session_share"),
        F.try_divide(F.col("located_ips").cast("double"), F.col("ips")).alias("ip_share"),
    )
