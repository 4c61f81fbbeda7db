import numpy as np
import pytest

from honeytrail.llm import hamming
from honeytrail.llm.hamming import nearest_codes, sign_codes


def closest(codes: list[tuple[int, int]], query: tuple[int, int], k: int) -> list[tuple[int, int, int, int]]:
    """The same by comparing the query with every code."""
    ranked = sorted(((code ^ query[1]) & (1 << 64) - 1, other) for other, code in codes if other != query[0])
    ranked = sorted((bits.bit_count(), other) for bits, other in ranked)[:k]
    return [(query[0], i + 1, other, distance) for i, (distance, other) in enumerate(ranked)]


@pytest.mark.parametrize("block", [200_000, 150])
def test_same_as_comparing_with_all_codes(spark, monkeypatch, block):
    monkeypatch.setattr(hamming, "CODE_BLOCK", block)
    monkeypatch.setattr(hamming, "QUERY_BLOCK", max(block // 5, 10))
    rng = np.random.default_rng(11)
    centres = rng.integers(0, 1 << 64, 12, dtype="u8")
    codes = centres[rng.integers(0, 12, 900)]
    for _ in range(5):
        codes = codes ^ np.uint64(1) << rng.integers(0, 64, 900, dtype="u8")
    codes[:60] = codes[0]  # equal codes, more than are asked for
    rows = list(zip(range(900), codes.view("i8").tolist()))
    table = spark.createDataFrame([(i, [code]) for i, code in rows], "vec_id bigint, code array<bigint>")
    for k in (1, 10, 70):
        found = sorted(map(tuple, nearest_codes(table, table.filter("vec_id % 20 = 0"), k).collect()))
        assert found == [row for query in rows[::20] for row in closest(rows, query, k)]


def test_odd_vectors(spark):
    rows = [(1, [0.5] * 64), (2, None), (3, []), (4, [0.5, None] * 32), (5, [-1.0] * 64), (6, [0.5]), (7, [float("nan")] * 64)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = dict(map(tuple, codes.collect()))
    assert sorted(found) == [1, 4, 5, 6, 7] and found[1] == [-1] and found[5] == [0] and found[6] == [1]
    assert nearest_codes(codes, codes, 10).count() == 20  # fewer others than asked for
    assert nearest_codes(codes.limit(0), codes, 10).count() == 0
    assert nearest_codes(codes, codes.limit(0), 10).count() == 0


def test_vectors_of_any_length(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(20, 100)), 10, axis=0) + 0.6 * rng.normal(size=(200, 100))
    rows = [(i, v[: 70 + i % 31].tolist()) for i, v in enumerate(vectors)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    signs = np.zeros((200, 2), object)
    for i, v in rows:
        words = [v[:64], v[64:]]
        signs[i] = [int("".join("1" if x > 0 else "0" for x in w), 2) for w in words]
    found = sorted(map(tuple, nearest_codes(codes, codes.filter("vec_id % 20 = 0"), 5).collect()))
    expected = []
    for q in range(0, 200, 20):
        far = sorted((sum((int(a) ^ int(b)).bit_count() for a, b in zip(signs[q], signs[i])), i) for i in range(200) if i != q)
        expected += [(q, rank + 1, i, d) for rank, (d, i) in enumerate(far[:5])]
    assert found == expected
