import zlib

import numpy as np
from pyspark.sql import functions as F

from honeytrail.llm import sharding
from honeytrail.llm.sharding import difference, shard_documents


def test_differencing_places_every_group_once():
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 10_000, 500)
    sums = np.zeros((500, 7), "i8")
    sums[:, 0] = sizes
    moves, total = difference(sums)
    assert np.array_equal(np.bincount(moves[:, 0], sizes, 7).astype("i8"), total)
    assert all(sorted(row) == list(range(7)) for row in moves.tolist())
    assert total.max() - total.min() <= 10  # placing the largest first leaves more than that


def check(docs, found, shards):
    rows = docs.select("doc_id", "text").collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted(
        (r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in rows)
    for k in range(shards):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))
    assert len({(r.text_crc32, r.shard) for r in found}) == len({r.text_crc32 for r in found})


def test_shards_are_balanced_over_several_levels(make_docs, monkeypatch):
    monkeypatch.setattr(sharding, "CHUNK", 200)
    monkeypatch.setattr(sharding, "NUMBERED", 50)
    docs = make_docs([(i, "x" * (i * 37 % 900) + str(i % 1500)) for i in range(3000)])
    found = shard_documents(docs, shards=8).collect()
    check(docs, found, 8)
    sums = [sum(r["size"] for r in found if r.shard == k) for k in range(8)]
    assert max(sums) - min(sums) <= 0.001 * sum(sums)


def test_odd_documents(make_docs, odd_docs):
    docs = odd_docs.unionByName(odd_docs.filter("doc_id IN (4, 8)"))  # repeated rows
    check(docs, shard_documents(docs, shards=24).collect(), 24)
    assert shard_documents(make_docs([])).count() == 0
    assert shard_documents(docs.withColumn("doc_id", F.lit(None).cast("bigint")), shards=2).count() == 12
