"""Networks that attacks come from, at whatever size fits."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.addresses import address_bits, network_text


def networks_around(hosts: DataFrame) -> DataFrame:
    """Each row of ``hosts`` once for every ``network`` around its ``bits``, from its whole family to the address alone."""
    each = hosts.select("*", F.explode(F.sequence(F.lit(1), F.length("bits"))).alias("length"))
    return each.withColumn("network", F.substring("bits", F.lit(1), F.col("length"))).drop("bits", "length")


def heavy_networks(sessions: DataFrame, percent: int = 1) -> DataFrame:
    """Networks with at least ``percent`` of all sessions, not counting those of heavy networks inside them.

    Sessions are counted per address first, then per network around it.  At each length at most
    100 / ``percent`` networks can be heavy, so what is left to settle, the smallest networks first, is a
    table of a few thousand rows at most, whatever the log's size.
    """
    per_ip = sessions.filter("src_ip IS NOT NULL").groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))
    hosts = per_ip.groupBy(address_bits(F.col("src_ip")).alias("bits")).agg(F.sum("n").alias("n")).filter("bits IS NOT NULL")
    total = hosts.agg(F.sum("n")).first()[0] or 0
    networks = networks_around(hosts).groupBy(F.col("network").alias("prefix")).agg(F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("ips"))
    large = networks.filter(F.col("sessions") * 100 >= percent * total).collect()

    explained: dict[str, int] = defaultdict(int)
    heavy = []
    for row in sorted(large, key=lambda r: -len(r.prefix)):
        own = row.sessions - explained[row.prefix]
        if own * 100 >= percent * total:
            heavy.append((row.prefix, row.sessions, row.ips, own))
            own = 0
        explained[row.prefix[:-1]] += row.sessions - own
    found = sessions.sparkSession.createDataFrame(heavy, "prefix string, sessions bigint, ips bigint, own_sessions bigint")
    return found.select(network_text(F.col("prefix")).alias("network"), "sessions", "ips", "own_sessions")
