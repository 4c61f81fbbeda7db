"""Addresses as bits, nearest located addresses and heavy networks, against Python's own address type."""

import random
import re
from collections import Counter
from ipaddress import IPv4Network, IPv6Network, ip_address

from pyspark.sql import functions as F

from honeytrail.functions.addresses import address_bits, network_text
from honeytrail.operators.locations import neighbour_geo
from honeytrail.operators.networks import heavy_networks

ODD = ["01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4\n", "::", "::1", "1::", "::ffff:1.2.3.4", "::FFFF:102:304", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::",
       "1::2::3", ":::", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.4", "", "host", "12345::", "1:2:3:4:5:6:7:8::", "0:0:1:0:0:0:1:0", ":1", "1:", "1:2:3:4:5:6:7:1.2.3.4"]


def bits_of(text):
    try:
        address = ip_address(text)
    except ValueError:
        return None
    if text.endswith("\n"):
        return None
    address = getattr(address, "ipv4_mapped", None) or address
    return f"{address.version}{int(address):0{address.max_prefixlen}b}"


def text_of(prefix):
    kind, width = (IPv4Network, 32) if prefix[0] == "4" else (IPv6Network, 128)
    return str(kind((int(prefix[1:].ljust(width, "0"), 2), len(prefix) - 1)))


def made_up_addresses(rng, n):
    """Addresses that share prefixes of many lengths."""
    four = [str(ip_address(0x0A000000 | rng.getrandbits(24) & rng.getrandbits(24) & rng.getrandbits(24))) for _ in range(n)]
    six = [str(ip_address(0x20010DB8 << 96 | rng.getrandbits(90) & rng.getrandbits(90) & rng.getrandbits(90))) for _ in range(n)]
    return four + six


def test_bits_and_text_of_networks(spark):
    texts = ODD + made_up_addresses(random.Random(1), 300)
    bits = spark.createDataFrame([(t,) for t in texts], "t string").select("t", address_bits(F.col("t")).alias("bits"))
    half = F.substring("bits", F.lit(1), F.floor(F.length("bits") / 2).cast("int"))
    for row in bits.select("*", network_text(F.col("bits")).alias("whole"), network_text(half).alias("half")).collect():
        expected = bits_of(row.t)
        assert row.bits == expected, row.t
        assert expected is None or (row.whole, row.half) == (text_of(expected), text_of(expected[: len(expected) // 2]))


def test_nearest_located_addresses(spark):
    rng = random.Random(2)
    known = [(ip, rng.choice(["Aland", "Bland", "", None]), rng.choice(["Ä Org", "Z Org", None])) for ip in {*made_up_addresses(rng, 40), "::ffff:10.9.9.9"}]
    pending = sorted({*made_up_addresses(rng, 60), "host", "10.9.9.8"} - {ip for ip, *_ in known})
    found = neighbour_geo(spark.createDataFrame([(ip,) for ip in pending], "ip string"), spark.createDataFrame(known, "ip string, country string, org string"))

    def most(values):
        counts = Counter(v for v in values if v)
        return min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None

    expected = set()
    for ip in pending:
        own = bits_of(ip)
        length = next((n for n in range(len(own or ""), 0, -1) if any(bits_of(k).startswith(own[:n]) for k, *_ in known)), None)
        near = [k for k in known if length and bits_of(k[0]).startswith(own[:length])]
        expected.add((ip, length and length - 1, len(near), most(k[1] for k in near), most(k[2] for k in near)))
    assert {tuple(r) for r in found.collect()} == expected
    nothing = neighbour_geo(spark.createDataFrame([("10.0.0.1",)], "ip string"), spark.createDataFrame([], "ip string, country string, org string"))
    assert [tuple(r) for r in nothing.collect()] == [("10.0.0.1", None, 0, None, None)]


def test_networks_of_many_located_addresses_are_not_broadcast(spark, tmp_path):
    """The file of located addresses is small, the networks around them are not."""
    number = F.col("id") * 48_271 % 2**24
    ip = F.concat_ws(".", F.lit("10"), *[F.shiftright(number, bits) % 256 for bits in (16, 8, 0)])
    spark.range(20_000).select(ip.alias("ip"), F.lit("Aland").alias("country"), F.lit("Z Org").alias("org")).write.parquet(str(tmp_path / "geo"))
    spark.range(500).select(F.concat(F.lit("10.1."), (F.col("id") / 250).cast("int"), F.lit("."), F.col("id") % 250).alias("ip")).write.parquet(str(tmp_path / "pending"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1m")
    try:
        found = neighbour_geo(spark.read.parquet(str(tmp_path / "pending")), spark.read.parquet(str(tmp_path / "geo")))
        assert {r.country for r in found.collect()} == {"Aland"}
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(limit, before)
    assert not re.search(r"BroadcastHashJoin \[network", plan)


def test_heavy_networks_of_all_lengths(spark):
    rng = random.Random(3)
    ips = made_up_addresses(rng, 150)
    came = [rng.choice(ips[: rng.choice([2, 20, 300])]) for _ in range(2000)] + ["host", None, "::ffff:10.0.0.0"]
    bits = [b for b in map(bits_of, filter(None, came)) if b]
    for percent in (1, 7):
        heavy, left = {}, Counter(bits)
        for length in range(129, 0, -1):
            sums = Counter()
            for b, n in left.items():
                sums[b[:length] if len(b) >= length else b] += n
            for prefix, own in list(sums.items()):
                if len(prefix) == length and own * 100 >= percent * len(bits):
                    inside = [b for b in bits if b.startswith(prefix)]
                    heavy[text_of(prefix)] = (len(inside), len(set(inside)), own)
                    del sums[prefix]
            left = sums
        found = heavy_networks(spark.createDataFrame([(ip,) for ip in came], "src_ip string"), percent).collect()
        assert {r.network: tuple(r)[1:] for r in found} == heavy
    assert heavy_networks(spark.createDataFrame([], "src_ip string")).count() == 0
