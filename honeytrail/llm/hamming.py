"""Exact nearest neighbours among binary codes, by multi-index hashing with growing radius.

A code is cut into segments, each with an index of its own.  If two codes differ in fewer than
``segments * (r + 1)`` bits, some segment differs in at most ``r``.  A query so looks up its segments
at radius 0, 1, 2 and on, verifies what it finds on the whole code, and stops as soon as the
``k``-th best distance is one that the radius so far proves complete.

Queries and codes meet in blocks, and the best of each block are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

# Bits of one word of a code, and of one segment.
WORD, SEGMENT = 64, 16
CODE_BLOCK, QUERY_BLOCK = 200_000, 20_000

_VALUES = np.arange(1 << SEGMENT, dtype="u8")
_FLIPS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT + 1)]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id, code`` of ``vec_id, embedding``: one bit for the sign of each number, in words of 64 bits.

    Vectors that are NULL or empty have no code and are left out; NULL numbers count as not positive.
    """

    def word(at: Column) -> Column:
        return F.aggregate(F.slice(F.col("embedding"), at * WORD + 1, WORD), F.lit(0).cast("bigint"),
                           lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")))

    last = F.floor((F.size("embedding") - 1) / WORD).cast("int")
    return vectors.filter(F.size("embedding") > 0).select("vec_id", F.transform(F.sequence(F.lit(0), last), word).alias("code"))


def _words(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """Codes as rows of ``width`` words; shorter ones end in zeros."""
    found = np.zeros((len(codes), width), "u8")
    for row, code in zip(found, codes.to_pylist(), strict=True):
        row[: len(code)] = np.array(code, "i8").view("u8")
    return found


class SegmentIndex:
    """Codes found by the value of any of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order], ids[order]
        self.segments = []
        for word in range(self.codes.shape[1]):
            for shift in range(0, WORD, SEGMENT):
                part = (self.codes[:, word] >> np.uint64(shift)) & np.uint64((1 << SEGMENT) - 1)
                by_value = np.argsort(part, kind="stable")
                self.segments.append((word, np.uint64(shift), by_value, np.searchsorted(part[by_value], np.arange((1 << SEGMENT) + 1))))

    def nearest(self, code: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` codes closest to ``code``, ties by id, without the row ``own``: ids and distances."""
        found, far, seen = np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(len(self.codes), bool)
        for radius in range(SEGMENT + 1):
            for at, (word, shift, order, starts) in enumerate(self.segments):
                value = (code[word] >> shift) & np.uint64((1 << SEGMENT) - 1)
                near = (_FLIPS[radius] ^ value).astype("i8")
                begin, count = starts[near], starts[near + 1] - starts[near]
                begin, count = begin[count > 0], count[count > 0]
                rows = order[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
                rows = rows[~seen[rows]]
                seen[rows] = True
                rows = rows[self.ids[rows] != own]
                found = np.concatenate([found, rows])
                far = np.concatenate([far, np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype="i8")])
                if len(found) > k:
                    best = np.lexsort((found, far))[:k]
                    found, far = found[best], far[best]
                # Every code within this distance has by now been looked at.
                complete = len(self.segments) * radius + at
                if len(found) >= k and far.max() <= complete:
                    return self.ids[found], far
        return self.ids[found], far


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, distance``: for each query the ``k`` closest codes, ties by id.

    Both inputs have ``vec_id, code``, codes in words of 64 bits; missing words count as 0.  A query is no neighbour of its own; with fewer than ``k``
    others it has fewer rows.
    """
    n, m = codes.count(), queries.count()
    code_blocks, query_blocks = max(1, -(-n // CODE_BLOCK)), max(1, -(-m // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "code", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        rows: Iterator = ()
        if asked.num_rows and block.num_rows:
            width = max(pc.max(pc.list_value_length(table.column("code"))).as_py() for table in (asked, block))
            index = SegmentIndex(_words(block.column("code"), width), block.column("vec_id").to_numpy())
            rows = [(q, v, d) for q, code in zip(asked.column("vec_id").to_pylist(), _words(asked.column("code"), width), strict=True)
                    for v, d in zip(*index.nearest(code, q, k), strict=True)]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "distance"), columns, strict=True)})

    left = dealt(queries, "query_block", query_blocks, "code_block", code_blocks).groupBy("query_block", "code_block")
    right = dealt(codes, "code_block", code_blocks, "query_block", query_blocks).groupBy("query_block", "code_block")
    best = left.cogroup(right).applyInArrow(search, "query_id bigint, vec_id bigint, distance bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest vectors, by sign code, of every vector whose id is divisible by 20."""
    codes = stored(sign_codes(read_table(spark, folder, "embeddings")), "codes")
    return nearest_codes(codes, codes.filter("vec_id % 20 = 0"), k=10)
