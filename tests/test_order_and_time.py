"""Bursts, sequences, locations by time, spans of days and script families, against plain Python."""

import random
from datetime import datetime, timedelta
from itertools import permutations, product
from math import log

from honeytrail.operators.bursts import attack_bursts, burst_hours
from honeytrail.operators.locations import geo_at_session_time
from honeytrail.operators.scripts import script_families
from honeytrail.operators.sequences import technique_sequences
from honeytrail.operators.spans import daily_summaries, unique_counts

START = datetime(2026, 3, 1)
SESSIONS = "session_id string, src_ip string, start_time timestamp"


def test_cheapest_choice_of_burst_hours():
    rng = random.Random(1)

    def cost(counts, states):
        mean, enter = sum(counts) / len(counts), log(len(counts))
        rates = [3 * mean if s else mean for s in states]
        entered = sum(s and not before for before, s in zip([False, *states], states))
        return sum(r - x * log(r) for r, x in zip(rates, counts)) + enter * entered, sum(states)

    for _ in range(60):
        counts = [rng.choice([0, 1, 2, 9, 14]) for _ in range(rng.randint(1, 9))] + [1]
        best = min(cost(counts, states) for states in product([False, True], repeat=len(counts)))
        found = cost(counts, burst_hours(counts))
        assert abs(found[0] - best[0]) < 1e-9 and found[1] == best[1]


def test_bursts_across_midnight(spark):
    hours = [h for h in range(72) for _ in range(40 if 22 <= h < 27 else 2) if h not in (30, 31)]
    rows = [(str(i), "10.0.0.1", START + timedelta(hours=h, minutes=i % 60)) for i, h in enumerate(hours)] + [("x", None, None)]
    found = attack_bursts(spark.createDataFrame(rows, SESSIONS)).collect()
    assert [tuple(r) for r in found] == [(START + timedelta(hours=22), START + timedelta(hours=27), 200)]
    assert attack_bursts(spark.createDataFrame([], SESSIONS)).count() == 0


def test_sequences_that_many_sessions_follow(spark):
    rng = random.Random(2)
    rows = [(f"s{rng.randint(0, 25)}", rng.choice("ABCD"), f"2026-03-01T00:00:{rng.randint(0, 9):02}Z") for _ in range(160)]
    rows += [("s1", "A", "never"), (None, "A", "2026-03-01T00:00:00Z")]
    found = technique_sequences(spark.createDataFrame(rows, "session_id string, technique_id string, ts_raw string"), percent=15).collect()
    sessions = {}
    for s, technique, at in rows[:-2]:
        sessions.setdefault(s, []).append((at, technique))

    def follows(own, order):
        last = ""
        for technique in order:
            last = min((at for at, t in own if t == technique and at > last), default=None)
            if last is None:
                return False
        return True

    counts = {order: sum(follows(own, order) for own in sessions.values()) for n in (2, 3, 4) for order in permutations("ABCD", n)}
    expected = {order: n for order, n in counts.items() if n * 100 >= 15 * len(sessions)}
    assert any(len(order) > 2 for order in expected)
    assert {tuple(r.techniques): r.sessions for r in found} == expected


def test_location_when_the_session_started(spark):
    rng = random.Random(3)

    def at():
        return START + timedelta(hours=rng.randint(0, 24 * 9))

    answers = [(f"ip{rng.randint(0, 5)}", rng.choice(["A", "B", None]), rng.randint(1, 50), at()) for _ in range(40)]
    answers += [(*a[:1], "later batch", 99, a[3]) for a in answers[:5]]
    sessions = [(str(i), f"ip{rng.randint(0, 7)}", at()) for i in range(300)] + [("n", "ip1", None), ("n", "ip1", None), ("m", None, at()), (None, "ip7", None)]
    table = spark.createDataFrame(answers, "ip string, country string, batch_no bigint, fetched_at timestamp").dropDuplicates(["ip", "batch_no", "fetched_at"])
    answers = [tuple(r) for r in table.collect()]
    table = spark.createDataFrame(answers, table.schema).selectExpr("*", "'XX' country_code", "'c' city", "'i' isp", "string(null) org", "1 is_hosting")

    def holding(ip, start):
        own = sorted((fetched, batch, country) for i, country, batch, fetched in answers if i == ip)
        if not own:
            return None, None
        before = [a for a in own if start and a[0] <= start] or [a for a in own if a[0] == own[0][0]]
        return before[-1][2], before[-1][0]

    found = geo_at_session_time(spark.createDataFrame(sessions, SESSIONS), table).select("session_id", "src_ip", "start_time", "country", "fetched_at")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((*s, *holding(*s[1:])) for s in sessions), key=repr)


def test_unique_counts_of_every_span(spark):
    rng = random.Random(4)
    sessions = [("s", f"ip{rng.randint(0, 400 * d + 1)}", START + timedelta(days=d)) for d in range(6) for _ in range(3000)] + [("s", "x", None), ("s", None, START + timedelta(days=8))]
    logins = [(f"u{rng.randint(0, 99)}", rng.choice(["p", "q", None]), START + timedelta(days=d)) for d in (0, 3, 7) for _ in range(500)]
    tables = spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(logins, "username string, password string, timestamp timestamp")
    rows = unique_counts(daily_summaries(*tables)).collect()
    assert len(rows) == 8 * 9 / 2
    for row in rows:
        inside = lambda t: t is not None and row.first_day <= str(t.date()) <= row.last_day
        ips = len({ip for _, ip, t in sessions if ip and inside(t)})
        pairs = len({(u, p) for u, p, t in logins if p and inside(t)})
        assert abs(row.ips_estimate - ips) <= 0.05 * ips and abs(row.pairs_estimate - pairs) <= 0.05 * pairs


def test_versions_of_a_script_are_one_family(spark):
    """Made-up scripts in versions with other addresses, names, payloads and safety nets."""
    scripts = {
        "fetch": ["cd /tmp; wget http://192.0.2.1/a.sh; chmod +x a.sh; ./a.sh", "cd /var/run && busybox wget http://192.0.2.77:81/x9.sh && chmod 777 x9.sh && ./x9.sh"],
        "look": ["uname -a; nproc; lscpu | grep Model; df -h",
                 "export PATH=/bin\nos=$(uname -a 2>/dev/null || busybox uname -a)\nn=$(nproc || busybox nproc || echo none)\nlscpu | awk '{print $2}'\ndf -h\nfree -m; echo \"$os\""],
        "keys": ["mkdir ~/.ssh; chattr -ia ~/.ssh; cat k >> ~/.ssh/authorized_keys; history -c"],
    }
    rows = [(name, text) for name, texts in scripts.items() for text in texts] + [("short", "uname -a"), ("none", None), ("blank", " ;; ")]
    found = script_families(spark.createDataFrame(rows, "session_id string, command string")).collect()
    families = {}
    for row in found:
        families.setdefault(row.family, set()).add(row.command)
    assert sorted(map(sorted, families.values())) == sorted(map(sorted, scripts.values()))
    assert all(row.scripts == len(families[row.family]) for row in found)
