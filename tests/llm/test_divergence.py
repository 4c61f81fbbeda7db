import random
import re
from collections import Counter, defaultdict

from honeytrail.llm import divergence
from honeytrail.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def by_counting(docs, least, top):
    """The same over dictionaries of all terms."""
    count, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        count[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    found = set()
    for lang, held in holding.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: c for (own, s), c in count.items() if own == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s, own in p.items():
            pairs = [(-sum((own[t] - p[o][t]) ** 2 // (own[t] + p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(-((own[t] - q[t]) ** 2 // (own[t] + q[t])), t.encode()) for t in kept if groups[s][t] and own[t] > q[t]]
            found |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)}
            found |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return found


def check(docs, least, top=10, levels=divergence.LEVELS):
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = [tuple(r) for r in source_divergence(docs, least, top, levels).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_counting(rows, least, top)
    return found


def test_same_as_counting_all_terms(make_docs, monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED", 50)  # many pieces
    monkeypatch.setattr(divergence, "HELD", 100)
    rng = random.Random(4)
    words = ["".join(rng.choices("abÀé日Zz", k=rng.randint(1, 9))) for _ in range(300)]
    rows = [(i, " ,;1"[i % 4].join(rng.choices(words[: 50 + i % 250], k=rng.randint(0, 60))), f"l{i % 3}" if i % 7 else None, f"s{i * i % 5}") for i in range(400)]
    docs = make_docs(rows).repartition(5)
    assert {r[2] for r in check(docs, 10)} == {"pair", "term"}
    check(docs, 3, top=2, levels=(1, 2, 3))
    check(docs, 5, levels=())


def test_sources_without_frequent_terms(make_docs):
    found = check(make_docs([(i, "same words", "en", f"s{i % 2}") for i in range(20)] + [(20, None, "en", "empty"), (21, "rare", "de", "a"), (22, "", "de", "b")]), 10)
    assert ("de", "a", "pair", "b", 0, 1) in found
    assert ("en", "s0", "pair", "s1", 0, 2) in found


def test_odd_documents(make_docs, odd_docs):
    check(odd_docs, 1)
    check(odd_docs.unionByName(odd_docs), 2)
    assert source_divergence(make_docs([])).count() == 0
