"""Shards of nearly equal bytes from groups that must stay together, by largest differencing.

A partial partition is a list of sums, one per shard.  Again and again the two with the largest
spread are combined in opposite order, the greatest sum of one with the least of the other, until
one is left (Karmarkar and Karp).  Tasks do this for their own groups; the partitions they end
with are the items of the next level, so no task or driver ever holds all groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

# Partial partitions that one task combines.
CHUNK = 20_000
# Rows that are numbered in one piece.
NUMBERED = 20_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine the partial partitions in the rows of ``sums``.

    Returns for each row the shard that each of its parts goes to, and the sums of the shards.
    """
    count, shards = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    parts = list(np.take_along_axis(sums, order, axis=1))
    heap = [(int(p[-1] - p[0]), i) for i, p in enumerate(parts)]
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = parts[a] + parts[b][::-1]
        placed = np.argsort(-joined, kind="stable")
        joined = joined[placed]
        merges.append((a, b, placed))
        heapq.heappush(heap, (int(joined[-1] - joined[0]), len(parts)))
        parts[a] = parts[b] = None
        parts.append(joined)
    into: list = [None] * len(parts)
    into[-1] = np.arange(shards)
    for node in range(len(parts) - 1, count - 1, -1):
        a, b, placed = merges[node - count]
        into[a] = np.empty(shards, "i8")
        into[a][placed] = into[node]
        into[b] = into[a][::-1]
        into[node] = None
    moves = np.empty((count, shards), "i8")
    np.put_along_axis(moves, order, np.array(into[:count]), axis=1)
    return moves, parts[-1]


def _level(items: DataFrame, chunks: int) -> DataFrame:
    """``item, chunk, moves`` for each partial partition ``item, sums``, and each chunk's own ``sums``."""
    schema = "item string, chunk bigint, moves array<bigint>, sums array<bigint>"

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        moves, total = difference(np.array(table.column("sums").to_pylist(), "i8"))
        chunk = table.column("chunk")[0].as_py()
        return pa.table({
            "item": pa.array([*table.column("item").to_pylist(), None], pa.string()),
            "chunk": pa.array([chunk] * (len(moves) + 1), pa.int64()),
            "moves": pa.array([*moves.tolist(), None], pa.list_(pa.int64())),
            "sums": pa.array([None] * len(moves) + [total.tolist()], pa.list_(pa.int64())),
        })

    chunked = items.select("item", "sums", F.pmod(F.xxhash64("item"), F.lit(chunks)).alias("chunk"))
    return stored(chunked.groupBy("chunk").applyInArrow(combine, schema), "differences")


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """``item, shard`` for indivisible groups ``item, size``, so that the shards' sizes are near equal."""
    first = F.concat(F.array(F.col("size")), F.array_repeat(F.lit(0).cast("bigint"), shards - 1))
    items, count = groups.select("item", first.alias("sums")), groups.count()
    placed = None
    while True:
        chunks = max(1, -(-count // CHUNK))
        level = _level(items, chunks)
        moved = level.filter("item IS NOT NULL").select("item", "chunk", "moves")
        if placed is None:
            placed = moved.select("item", F.col("chunk").cast("string").alias("_in"), F.element_at("moves", 1).alias("shard"))
        else:
            step = moved.select(F.col("item").alias("_in"), F.col("chunk").cast("string").alias("_next"), "moves")
            placed = placed.join(step, "_in").select(
                "item", F.col("_next").alias("_in"), F.element_at("moves", F.col("shard").cast("int") + 1).alias("shard"))
        if chunks == 1:
            return placed.select("item", F.col("shard").cast("int").alias("shard"))
        items, count = level.filter("item IS NULL").select(F.col("chunk").cast("string").alias("item"), "sums"), chunks


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    A row's size is its text's UTF-8 bytes and ``overhead``.  Rows with equal texts share a shard,
    NULL counting as empty; apart from that the shards' sizes are near equal.  Slots number each
    shard's rows from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + overhead).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.md5(text).alias("item")), "sizes")
    groups = stored(rows.groupBy("item").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "groups")
    pieces = max(1, -(-(groups.agg(F.sum("n")).first()[0] or 0) // (NUMBERED * shards)))
    piece = F.pmod(F.xxhash64("doc_id", "size"), F.lit(pieces)).alias("piece")
    placed = stored(rows.join(balance(groups, shards), "item").select("doc_id", "size", "text_crc32", "shard", piece), "placed")
    counts = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "offsets")
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("within", within).join(offsets, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes that keep equal texts together."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
