import random

import pytest

from honeytrail.llm.mixing import document_mix, mix, plan_mix, source_targets


def shared_out(sizes: list[int], weights: list[int], most: float) -> list[float]:
    """Targets by filling up one source after another until none is above its limit."""
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else left * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if i not in full and t > most * sizes[i]}
        if not over:
            return targets
        full |= over


def test_targets(spark):
    rng = random.Random(4)
    for n in (1, 2, 3, 7, 12):
        sizes = [rng.choice([0, 3, 50, 1000, 90_000]) + 1 for _ in range(n)]
        names = [*(chr(0x41 + 7 * i) for i in range(n - 1)), None]
        found = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size bigint")).collect()
        by_name = {r.source: r.target for r in found}
        assert [by_name[name] for name in names] == pytest.approx(shared_out(sizes, [1 + i % 3 for i in range(n)], 3.0))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", "c", None]), rng.randint(0, 400)) for i in range(6000)]
    rows += [(7000, "long", 50_000), (7001, "long", 10), (7002, "none", 0)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mix(sizes, plan_mix(sizes)).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert all(0 <= r.copies <= 3 for r in mixed)
    for source in {r[1] for r in rows}:
        own = [r for r in mixed if r.source == source]
        off = abs(sum(r.copies * r["size"] for r in own) - own[0].target)
        assert off <= max(r["size"] for r in own) / 2, source
        assert len(own) < 100 or off <= 0.001 * own[0].target, source
    again = mix(sizes.repartition(5), plan_mix(sizes.repartition(3))).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def chances_by_length(counts: dict[int, int], gap: float) -> dict[int, float]:
    """The chance of each length that brings ``gap`` words on average, found by halving."""
    low, high = 0.0, 1.0
    for _ in range(200):
        scale = (low + high) / 2
        words = sum(n * size * min(1.0, scale * size**0.5) for size, n in counts.items())
        low, high = (scale, high) if words < gap else (low, scale)
    return {size: min(1.0, low * size**0.5) for size in counts}


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    counts = {10: 6000, 40: 6000, 90: 3000, 400: 1000, 40_000: 5}
    rows = [(name, size) for name in "abc" for size, n in counts.items() for _ in range(n)]
    sizes = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, source string, size bigint")
    mixed = mix(sizes, plan_mix(sizes)).toPandas()
    total = sum(n * size for size, n in counts.items())
    for source, share in (("a", 0.5), ("b", 1.0), ("c", 1.5)):
        own = mixed[mixed.source == source]
        assert (own.copies * own["size"]).sum() == pytest.approx(share * total, rel=0.001)
        chances = chances_by_length(counts, share % 1 * total) if share % 1 else dict.fromkeys(counts, 0.0)
        taken = own.groupby("size").copies.mean()
        for size, n in counts.items():
            assert taken[size] == pytest.approx(share // 1 + chances[size], abs=0.0001 + 4 * (0.25 / n) ** 0.5 * (chances[size] < 1)), (source, size)


def test_documents_without_ids(spark, tmp_path):
    rows = [(None, "a", "some words here") for _ in range(300)] + [(i, "b", "five words in each text") for i in range(300)]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_mix(spark, str(tmp_path)).toPandas()
    for missing, own in found.groupby(found.doc_id.isna()):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], abs=5), missing


def test_odd_documents(spark, odd_docs):
    from honeytrail.llm.texts import word_count

    docs = odd_docs.withColumn("size", word_count(odd_docs.text))
    found = {r.doc_id: r for r in docs.select("doc_id", "size").collect()}
    assert [found[i]["size"] for i in range(1, 11)] == [0, 0, 0, 1, 1, 0, 3, 100_000, 1, 3]
    mixed = mix(docs, plan_mix(docs))
    assert sorted(mixed.columns) == sorted([*docs.columns, "source_size"]) and mixed.count() == 10
    empty = docs.limit(0)
    assert mix(empty, plan_mix(empty)).count() == 0
