"""Where addresses without a location probably are, and where addresses were at the time of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.functions.addresses import address_bits
from honeytrail.operators.geo import GEO_VALUE_COLUMNS
from honeytrail.operators.networks import networks_around

_DAY = 86_400_000_000


def neighbour_geo(pending: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """For each ``ip`` of ``pending``, the country and organisation of the located addresses nearest to it.

    The nearest are those that share most leading bits.  Every network around an address is one row, so
    the smallest network that holds a located address is found by an ordinary join on networks.  An address
    is in dozens of networks, far more rows than Spark expects from the size of its table, so the join is
    told to merge: by that estimate it would broadcast a side that doesn't fit the driver.
    """
    bits = address_bits(F.col("ip")).alias("bits")
    kinds = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("any", F.lit("any")), ("country", F.col("country")), ("org", F.col("org")))]
    votes = networks_around(ip_geo.select(bits, "country", "org")).select("network", F.inline(F.array(*kinds))).filter(F.col("value") != "")
    counted = votes.groupBy("network", "kind", "value").agg(F.count(F.lit(1)).alias("n"))

    def most(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), "value")))["value"].alias(kind)

    networks = counted.groupBy("network").agg(F.max(F.when(F.col("kind") == "any", F.col("n"))).alias("neighbours"), most("country"), most("org"))
    size = F.length("network")
    around = networks_around(pending.select("ip", bits)).join(networks.hint("merge"), "network")
    found = around.groupBy("ip").agg(F.max_by(F.struct((size - 1).alias("prefix_len"), "neighbours", "country", "org"), size).alias("nearest"))
    return pending.select("ip").join(found, "ip", "left").select(
        "ip", "nearest.prefix_len", F.coalesce("nearest.neighbours", F.lit(0)).cast("bigint").alias("neighbours"), "nearest.country", "nearest.org")


def geo_at_session_time(sessions: DataFrame, normalized: DataFrame) -> DataFrame:
    """Every session with the answer that held when it started, or its address's first answer if it came before.

    ``normalized`` holds :func:`honeytrail.operators.geo.normalize_geo` rows.  The answers that hold at
    the start of a day are worked out per address and day; sessions then only look at their own day, so
    an address that is busy for weeks is split by days.
    """
    values = F.struct(*GEO_VALUE_COLUMNS, "fetched_at")
    answers = normalized.groupBy("ip", "fetched_at").agg(F.max(F.struct("batch_no", *GEO_VALUE_COLUMNS)).alias("a")).select(
        "ip", "fetched_at", *[F.col(f"a.{c}").alias(c) for c in GEO_VALUE_COLUMNS])
    answers = answers.select(F.col("ip").alias("src_ip"), F.unix_micros("fetched_at").alias("t"), values.alias("answer"))
    own = F.struct("session_id", "start_time").alias("session")
    timed = sessions.select("src_ip", F.unix_micros("start_time").alias("t"), own)
    day = F.floor(F.col("t") / _DAY).alias("day")

    per_day = answers.groupBy("src_ip", day).agg(F.min_by("answer", "t").alias("first"), F.max_by("answer", "t").alias("last"))
    active = timed.filter("src_ip IS NOT NULL").select("src_ip", day).distinct()
    days = Window.partitionBy("src_ip").orderBy("day")
    before = F.last("last", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("first", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    held = active.join(per_day, ["src_ip", "day"], "full").select("src_ip", "day", F.coalesce(before, first).alias("answer"))

    none = F.lit(None)
    rows = (
        timed.filter("src_ip IS NOT NULL").select("src_ip", day, "t", F.lit(2).alias("kind"), "session", none.cast(answers.schema["answer"].dataType).alias("answer"))
        .unionByName(answers.select("src_ip", day, "t", F.lit(1).alias("kind"), none.cast(timed.schema["session"].dataType).alias("session"), "answer"))
        .unionByName(held.select("src_ip", "day", none.cast("bigint").alias("t"), F.lit(0).alias("kind"), none.cast(timed.schema["session"].dataType).alias("session"), "answer"))
    )
    so_far = Window.partitionBy("src_ip", "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    located = rows.withColumn("answer", F.last("answer", ignorenulls=True).over(so_far)).filter("kind = 2").select("src_ip", "session", "answer")
    unknown = timed.filter("src_ip IS NULL").select("src_ip", "session", none.cast(answers.schema["answer"].dataType).alias("answer"))
    return located.unionByName(unknown).select("session.session_id", "src_ip", "session.start_time", "answer.*")
