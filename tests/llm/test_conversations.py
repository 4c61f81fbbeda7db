import random
from hashlib import sha256

from honeytrail.llm.conversations import Waiting, conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, n_convs string"


def by_walking(turns, ids=()):
    """The same with the whole trie in one dictionary."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        children = [totals[n] for n in totals if n[:-1] == node and n]
        words = len(node[-1][1].encode().split()) if node else 0
        totals[node] = (len(children), sum(c[1] for c in children) or 1, sum(c[2] for c in children) + (len(members[node]) - 1) * words)
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), *totals[node],
         sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()
    }


def check(spark, turns, ids=None, **sizes):
    rows = spark.createDataFrame([(*t, "own", None) for t in turns], SCHEMA).repartition(3)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    found = [tuple(r) for r in conversation_trie(rows, listed, **sizes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_walking(turns, ids or ())


def made_up_turns(rng, convs):
    """Invented turns: many conversations begin alike, and some are equal."""
    return [(c, i, "user" if i % 2 else None, f"turn {rng.choice('aab')} of {i}") for c in range(convs) for i in range(rng.randint(0, 7))]


def test_same_as_walking_the_trie(spark):
    turns = made_up_turns(random.Random(3), 400)
    check(spark, turns, ids=range(-3, 400))
    for crown in (1, 20, 10_000):  # from one shared node to all of them
        check(spark, turns, crown=crown, waiting=10)


def test_one_conversation_with_most_turns(spark):
    long = [(5, i, "user", f"line {i}") for i in range(3000)]
    check(spark, long + [(c, i, "user", f"line {i}") for c in (2, 9) for i in range(40)] + [(7, 0, "user", "other")])


def test_odd_turns(spark):
    odd = [(1, None, None, None), (1, 0, "", ""), (1, 0, "a", "x"), (1, 0, "a", "x"), (2, None, "", None), (2, 3, None, "z" * 100_000),
           (None, 1, "a", "b"), (3, 1, "ab", "c"), (4, 1, "a", "bc"), (2**40, 1, "a", "bc"), (-7, 1, "a", "  two words ")]
    check(spark, odd)
    check(spark, [], ids=[3, 4])
    check(spark, [])


def test_waiting_totals_come_in_order_from_disk():
    rng = random.Random(8)
    queue = Waiting(16)
    nodes = sorted({(-rng.randint(0, 30), rng.randint(0, 50)) for _ in range(800)})
    for depth, conv in rng.sample(nodes, len(nodes)):
        for i in range(3):
            queue.push(depth, conv, i, 10 * i)
    assert queue.runs and all(sorted(queue.take(-depth, conv)) == [(0, 0), (1, 10), (2, 20)] for depth, conv in nodes)
    assert not queue.heap
