import random
from collections import defaultdict

import numpy as np
import xxhash

from honeytrail.llm import simhash
from honeytrail.llm.simhash import fingerprint, link_fingerprints, near_duplicates, plan_parts


def plain_fingerprint(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(codes: list[int], distance: int) -> dict[int, int]:
    """The least position that each position is linked to, by comparing all pairs."""
    of = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j in range(i):
                if (a ^ codes[j]).bit_count() <= distance and of[i] != of[j]:
                    of[i] = of[j] = min(of[i], of[j])
                    changed = True
    return dict(enumerate(of))


def near_codes(rng: random.Random, n: int) -> list[int]:
    """Codes in chains of neighbours, with bits that vary together."""
    codes = [0]
    for _ in range(n):
        code = rng.choice(codes) if rng.random() < 0.7 else rng.getrandbits(32) * 0x100000001
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            code ^= 1 << bit
        codes.append(code)
    return sorted(set(codes))


def test_fingerprints():
    rng = random.Random(8)
    for n in (0, 1, 3, 4, 5, 40):
        text = " \n".join(rng.choices(["Ab", "é", "É", "cd", "x y"], k=n))
        assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


def test_thresholds_leave_no_pair_out():
    rng = np.random.default_rng(9)
    bits = rng.random((64, 64))
    for n in (10, 10**6, 10**9, 10**12):
        for distance in (0, 1, 4, 7):
            plan = plan_parts(n, (bits + bits.T) * n / 4 + np.diag(np.full(64, n / 2)), distance)
            assert sum(threshold + 1 for _, threshold in plan) == distance + 1
            assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_same_groups_as_all_pairs(spark, monkeypatch):
    from honeytrail.operators.graph import connected_components

    codes = near_codes(random.Random(10), 500)
    rows = [(int(np.uint64(c).view("i8")), i) for i, c in enumerate(codes)]
    for distance, block in ((4, 50_000), (4, 20), (2, 50_000)):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
        links = link_fingerprints(spark.createDataFrame(rows, "fp bigint, node bigint"), distance)
        found = dict(map(tuple, connected_components(links).collect()))
        assert {i: found.get(i, i) for i in range(len(codes))} == groups(codes, distance)


def test_odd_documents(make_docs, odd_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs.unionByName(odd_docs.filter("doc_id = 4"))).collect()}
    by_group = defaultdict(set)
    for r in found.values():
        by_group[r.component_id].add(r.doc_id)
    assert dict(by_group) == {1: {1, 2, 3, 6}, 4: {4, 5}, 7: {7}, 8: {8}, 9: {9}, 10: {10}}
    assert found[1].fp == 0
    assert near_duplicates(make_docs([])).count() == 0


def test_rows_without_an_id_join_no_other_group(make_docs):
    """Unrelated texts without an id stay apart, and large ids beside them stay exact."""
    large = (1 << 53) + 1
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"}
    rows = [(None, texts["a"]), (None, texts["b"]), (None, texts["c"]), (large, texts["c"]), (large + 2, texts["d"]), (7, texts["e"]), (7, texts["f"])]
    rows += [(large + 4, texts["a"] + " a"), (large + 6, texts["d"])]
    found = near_duplicates(make_docs(rows), distance=12).collect()
    component = {r.fp: r.component_id for r in found}
    at = {name: component[int(np.uint64(fingerprint(text.encode(), 4)).view("i8"))] for name, text in texts.items()}
    assert at == {"a": large + 4, "b": None, "c": large, "d": large + 2, "e": 7, "f": 7}
