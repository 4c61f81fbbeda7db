"""Dashboard and ad hoc reports over the event and geolocation tables.

Counts are exact.  Top-k reports rank by count descending, then by their keys
ascending in binary string order with NULLs first, so ties are reproducible;
Spark plans ``orderBy(...).limit(n)`` as a single ``TakeOrderedAndProject``
that keeps only ``n`` rows per partition before the final merge.  Reports
that join sessions to the geolocation table count per address first, so the
join sees one row per address however skewed the traffic is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.text import credential_pair
from honeytrail.functions.time import utc_day, utc_hour
from honeytrail.operators.geo import GEO_VALUE_COLUMNS
from honeytrail.operators.joins import attach_scalars, join_dimension


def top_k(counts: DataFrame, keys: list[str], n: int, count_col: str = "count") -> DataFrame:
    """The first ``n`` rows by ``count_col`` descending, then ``keys`` ascending with NULLs first."""
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return counts.orderBy(*order).limit(n)


def _count_by(df: DataFrame, keys: list[Column | str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def attempts_over_time(logins: DataFrame) -> DataFrame:
    """Login attempts per UTC day (``yyyy-MM-dd``), NULL day included, ascending."""
    return _count_by(logins, [utc_day(F.col("timestamp")).alias("day")], "attempts").orderBy(
        F.col("day").asc_nulls_first()
    )


def sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC clock hour ('00'-'23') over all days, NULL hour included, ascending."""
    hour = F.lpad(utc_hour(F.col("start_time")).cast("string"), 2, "0")
    return _count_by(sessions, [hour.alias("hour")], "sessions").orderBy(F.col("hour").asc_nulls_first())


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC start day, NULL day included, ascending."""
    return _count_by(sessions, [utc_day(F.col("start_time")).alias("day")], "sessions").orderBy(
        F.col("day").asc_nulls_first()
    )


def summary(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """The five headline figures, one scan per table, fused into one row."""
    s = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("src_ip").alias("unique_ips"),
    )
    lg = logins.agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("success") == 1).alias("total_success"),
        F.count_distinct(credential_pair(F.col("username"), F.col("password"))).alias("unique_credential_pairs"),
    )
    return attach_scalars(s, lg).select(
        "total_sessions", "total_attempts", "total_success", "unique_ips", "unique_credential_pairs"
    )


def sessions_per_ip(sessions: DataFrame) -> DataFrame:
    """Session count per non-NULL source address (``src_ip, sessions``)."""
    return _count_by(sessions.filter(F.col("src_ip").isNotNull()), ["src_ip"], "sessions")


def ip_geo_counts(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Per located address: its session count and geolocation columns."""
    geo = ip_geo.select(F.col("ip").alias("src_ip"), *GEO_VALUE_COLUMNS)
    return join_dimension(sessions_per_ip(sessions), geo, "src_ip", "inner")


def hosting_split(sessions: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Distinct located addresses on hosting networks and on residential ones."""
    located = join_dimension(
        sessions.select("src_ip").filter(F.col("src_ip").isNotNull()).distinct(),
        ip_geo.select(F.col("ip").alias("src_ip"), "is_hosting"),
        "src_ip",
        "inner",
    )
    return located.agg(
        F.count_distinct(F.when(F.col("is_hosting") == 1, F.col("src_ip"))).alias("hosting_count"),
        F.count_distinct(F.when(F.col("is_hosting") == 0, F.col("src_ip"))).alias("residential_count"),
    )


def hosting_share(split: DataFrame) -> DataFrame:
    """Hosting percentage rounded half up after dividing, and its complement to 100."""
    h = F.col("hosting_count").cast("double")
    total = F.col("hosting_count") + F.col("residential_count")
    pct = F.floor(F.try_divide(h, total) * F.lit(100.0) + F.lit(0.5)).cast("bigint")
    return split.select(pct.alias("hosting_pct")).select(
        "hosting_pct", (F.lit(100) - F.col("hosting_pct")).cast("bigint").alias("residential_pct")
    )


def top_ips(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Source addresses with the most sessions."""
    counts = sessions_per_ip(sessions).select(F.col("src_ip").alias("ip"), F.col("sessions").alias("count"))
    return top_k(counts, ["ip"], n)


def top_credentials(logins: DataFrame, n: int = 10) -> DataFrame:
    """Username and password pairs tried most often; NULLs form groups."""
    return top_k(_count_by(logins, ["username", "password"]), ["username", "password"], n)


def top_usernames(logins: DataFrame, n: int = 10) -> DataFrame:
    """Usernames tried most often; NULL is a group."""
    return top_k(_count_by(logins, ["username"]), ["username"], n)


def top_passwords(logins: DataFrame, n: int = 10) -> DataFrame:
    """Passwords tried most often; NULL and the empty string are groups."""
    return top_k(_count_by(logins, ["password"]), ["password"], n)


def top_commands(commands: DataFrame, n: int = 10) -> DataFrame:
    """Exact command strings executed most often; NULL and empty are groups."""
    return top_k(_count_by(commands, ["command"]), ["command"], n)


def _grouped_with_lowest_ip(per_ip: DataFrame, key: str, carried: dict[str, str]) -> DataFrame:
    """Sessions per ``key`` with ``carried`` columns from the group's lowest address."""
    pick = F.min(F.struct(F.col("src_ip"), *[F.col(src) for src in carried]))
    grouped = per_ip.groupBy(key).agg(F.sum("sessions").alias("count"), pick.alias("low"))
    return grouped.select(key, *[F.col(f"low.{src}").alias(out) for src, out in carried.items()], "count")


def top_countries(sessions: DataFrame, ip_geo: DataFrame, n: int = 10) -> DataFrame:
    """Countries with the most sessions; the code is that of the group's lowest address."""
    per_ip = ip_geo_counts(sessions, ip_geo).filter(F.col("country").isNotNull())
    grouped = _grouped_with_lowest_ip(per_ip, "country", {"country_code": "code"})
    return top_k(grouped.select("country", "code", F.col("count").cast("bigint").alias("count")), ["country"], n)


def top_orgs(sessions: DataFrame, ip_geo: DataFrame, n: int = 10) -> DataFrame:
    """Organisations (neither NULL nor empty) with the most sessions, ISP and country of the lowest address."""
    per_ip = ip_geo_counts(sessions, ip_geo).filter(F.col("org").isNotNull() & (F.col("org") != F.lit("")))
    grouped = _grouped_with_lowest_ip(per_ip, "org", {"isp": "isp", "country": "country"})
    return top_k(grouped.select("org", "isp", "country", F.col("count").cast("bigint").alias("count")), ["org"], n)


def _per_session_counts(logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Per non-NULL session id: attempts, successes and commands."""
    a = logins.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success") == 1).alias("successes")
    )
    c = commands.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("commands")
    )
    return a.join(c, "session_id", "full_outer")


def ip_activity(sessions: DataFrame, logins: DataFrame, commands: DataFrame) -> DataFrame:
    """Per source address: sessions, attempts, successes, commands, first and last activity, active days.

    Logins and commands are counted per session first; a session id opened
    from two addresses counts toward each.
    """
    per_session = _per_session_counts(logins, commands)
    own = sessions.filter(F.col("src_ip").isNotNull())
    linked = own.join(per_session, "session_id", "left")
    return linked.groupBy(F.col("src_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum("successes"), F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce(F.sum("commands"), F.lit(0)).cast("bigint").alias("commands"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
        F.count_distinct(utc_day(F.col("start_time"))).alias("active_days"),
    )


def credential_spraying(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Per source address: attempts, successes and distinct usernames, passwords and pairs tried."""
    owners = sessions.filter(F.col("session_id").isNotNull() & F.col("src_ip").isNotNull()).select(
        "session_id", "src_ip"
    )
    attributed = logins.filter(F.col("session_id").isNotNull()).join(owners, "session_id", "inner")
    # Collapse to distinct (ip, username, password) first; the hot address then
    # carries one row per pair into the per-address aggregate.
    pairs = attributed.groupBy("src_ip", "username", "password").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("success") == 1).alias("ok")
    )
    return pairs.groupBy(F.col("src_ip").alias("ip")).agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.sum("ok").cast("bigint").alias("successes"),
        F.count_distinct("username").alias("usernames"),
        F.count_distinct("password").alias("passwords"),
        F.count(F.lit(1)).alias("pairs"),
    )
