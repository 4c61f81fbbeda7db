"""What conversations share: the trie of their turns, with totals for every subtree.

A node is a sequence of turns that some conversation starts with.  It is known by its depth and the
least conversation that has it.  Totals travel forward in time: nodes are sorted by descending depth,
so that every child comes before its parent, and each sends its totals on through a priority queue
from which the parent takes them when its turn comes.

Nodes that many conversations share form the crown of the trie; there are at most ``CROWN`` of them,
whatever the input.  Each subtree below the crown lies whole in one shard.  Shards are worked off side
by side, then their topmost totals are handed to the crown.  Where a single conversation goes on alone,
nothing is left to add up, so only the first of these nodes sends its totals.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from tempfile import TemporaryFile
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.llm.texts import word_count
from honeytrail.sources.scratch import stored

CROWN = 10_000
# Totals that a task keeps in memory while they wait for their parent.
WAITING = 500_000
# Conversation ids that are written into one string.
LISTED = 1000

NODE = ["depth", "x", "y"]
_HASHES = 1 << 62


def _items(file: IO[bytes]) -> Iterator[list[int]]:
    with file:
        while len(block := np.fromfile(file, "i8", 4 * 4096)):
            yield from block.reshape(-1, 4).tolist()


class Waiting:
    """A priority queue of ``(-depth, conv, leaves, saved)``; what exceeds ``most`` waits in sorted runs on disk.

    The runs lie where Spark's own tasks spill, and go with the task.  Of each run only the first
    item is in memory.
    """

    def __init__(self, most: int):
        self.most = most
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[Iterator[list[int]]] = []

    def push(self, *item: int) -> None:
        heappush(self.heap, (*item, -1))
        if len(self.heap) > self.most + len(self.runs):
            self._spill()

    def take(self, depth: int, conv: int) -> Iterator[tuple[int, int]]:
        """Remove and return what waits for this node; nodes must come in the queue's order."""
        while self.heap and self.heap[0][0] == -depth and self.heap[0][1] == conv:
            *_, leaves, saved, run = heappop(self.heap)
            if run >= 0:
                self._next(run)
            yield leaves, saved

    def _spill(self) -> None:
        new = sorted(item[:4] for item in self.heap if item[4] < 0)
        self.heap = [item for item in self.heap if item[4] >= 0]
        heapify(self.heap)
        file = TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        np.array(new, "i8").tofile(file)
        file.seek(0)
        self.runs.append(_items(file))
        self._next(len(self.runs) - 1)

    def _next(self, run: int) -> None:
        item = next(self.runs[run], None)
        if item is not None:
            heappush(self.heap, (*item, run))


def _pass_up(nodes: DataFrame, most: int) -> DataFrame:
    """``depth, conv, children, leaves, saved``: totals of every node's subtree.

    ``nodes`` has ``depth, conv, parent, saved, children, leaves``, with what is known already, and
    each partition is sorted by descending depth, then ``conv``.  A node whose ``parent`` is NULL sends nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = Waiting(most)
        for batch in batches:
            found = []
            for depth, conv, parent, saved, children, leaves in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for more_leaves, more_saved in waiting.take(depth, conv):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                found.append((depth, conv, children, leaves, saved))
                if parent is not None:
                    waiting.push(1 - depth, parent, leaves, saved)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                 names=["depth", "conv", "children", "leaves", "saved"])

    ordered = nodes.select("depth", "conv", "parent", "saved", "children", "leaves").sortWithinPartitions(F.desc("depth"), "conv")
    return ordered.mapInArrow(run, "depth bigint, conv bigint, children bigint, leaves bigint, saved bigint")


def _running_sums(turns: DataFrame, order: list[str], **values: Column) -> DataFrame:
    """``turns`` with the sum of each value over the conversation's turns so far.

    The parts of a long conversation are summed side by side; each then adds what came before it.
    """
    rows = turns.withColumns(values)
    so_far = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(name).alias(name) for name in values])
    carried = parts.select("conv_id", "part", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in values])
    carried = carried.filter(F.col(f"{next(iter(values))}_before").isNotNull())
    summed = rows.withColumns({name: F.sum(name).over(so_far) for name in values}).join(carried, ["conv_id", "part"], "left")
    whole = {name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in values}
    return summed.withColumns(whole).drop(*[f"{name}_before" for name in values])


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, x, y, parent_x, parent_y, words``: one row for each turn, without its text.

    ``x, y`` stand for all turns up to this one: they are sums of two hashes of each turn at its depth.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    small = stored(turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                                F.xxhash64(F.lit(2), role, text).alias("b"), word_count(text).alias("words")), "turns")
    order = ["turn", "role", "a"]
    dealt = stored(small.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "ordered")
    deep = _running_sums(dealt, order, depth=F.lit(1).cast("long"))
    own = {name: F.xxhash64("depth", h).cast("decimal(20,0)") for name, h in (("own_x", "a"), ("own_y", "b"))}
    summed = _running_sums(deep.withColumns(own), ["depth"], x=F.col("own_x"), y=F.col("own_y"))

    def short(value: Column) -> Column:
        return F.pmod(value, F.lit(_HASHES).cast("decimal(20,0)")).cast("long")

    return summed.select("conv_id", "depth", short(F.col("x")).alias("x"), short(F.col("y")).alias("y"),
                         short(F.col("x") - F.col("own_x")).alias("parent_x"), short(F.col("y") - F.col("own_y")).alias("parent_y"), "words")


def _ends(paths: DataFrame, ids: DataFrame) -> DataFrame:
    """``depth, x, y, ends_sha256`` of the nodes where conversations end.

    Ids are written into strings by ranges of ids, so that many equal conversations are spread out;
    the strings of a node are then read in order, without holding them.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in NODE])
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", none).alias("node"))
    listed = ends.groupBy("node", F.floor(F.col("conv_id") / LISTED).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, found = None, None, []
        for batch in batches:
            for *own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = own, sha256(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=[*NODE, "ends_sha256"])
                found = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=[*NODE, "ends_sha256"])

    rows = listed.select("node.*", "range", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return rows.select(*NODE, "ids").mapInArrow(digest, "depth bigint, x bigint, y bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, crown: int = CROWN, waiting: int = WAITING) -> DataFrame:
    """One row for each distinct sequence of turns that conversations start with, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``, NULL
    first, ties by role and text.  A NULL role or text counts as empty, rows without a ``conv_id`` are
    ignored.  ``ids`` may list conversations by ``conv_id``, so that those without turns count too.

    Columns: ``conv_id``, the least conversation with this start, and ``depth`` name the node,
    ``parent_conv_id`` and the depth before it its parent.  ``n_convs`` conversations have this start,
    ``n_children`` different turns follow it and ``n_leaves`` sequences end below it.
    ``saved_tokens`` counts the words that needn't be read again in the whole subtree if equal starts
    are read once.  ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the
    conversations that end here.
    """
    paths = stored(_paths(turns.filter("conv_id IS NOT NULL")), "paths")
    listed = paths.select("conv_id") if ids is None else ids.select("conv_id").filter("conv_id IS NOT NULL").unionByName(paths.select("conv_id"))
    ids = stored(listed.distinct(), "conversations")
    zero = [F.lit(0).cast("long").alias(c) for c in NODE]
    root = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv")).filter("n_convs > 0").select(
        *zero, F.lit(None).cast("long").alias("parent_x"), F.lit(None).cast("long").alias("parent_y"), "n_convs", "conv", F.lit(0).cast("long").alias("words"))
    shared = paths.groupBy(*NODE).agg(
        F.first("parent_x").alias("parent_x"), F.first("parent_y").alias("parent_y"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv"), F.first("words").alias("words"))
    nodes = stored(root.unionByName(shared), "nodes")

    # A level's nodes share out its turns, so at most ``crown`` nodes have more conversations than this.
    limit = paths.count() // crown + 1
    high = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    upper = stored(nodes.filter(high), "crown")

    def as_parent(rows: DataFrame) -> DataFrame:
        return rows.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv").alias("parent"), F.col("n_convs").alias("parent_n"))

    up = ["depth", "parent_x", "parent_y"]
    crowned = F.broadcast(as_parent(upper))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    unknown = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves")]
    # The highest node of each conversation below the crown names its shard.
    shards = paths.join(crowned, up).groupBy("conv_id").agg(F.max(F.struct("depth", "x")).alias("top")).select(F.col("conv_id").alias("conv"), "top.x")
    low = nodes.filter(~high)
    tops = stored(low.join(crowned, up), "tops")
    inner = low.join(crowned, up, "left_anti").join(as_parent(low), up)
    linked = stored(inner.unionByName(tops.select(*inner.columns)).select("conv", "depth", "parent"), "links")
    sent = inner.filter("parent_n > 1").select("depth", "conv", "parent", saved).unionByName(tops.select("depth", "conv", F.lit(None).cast("long").alias("parent"), saved))
    sharded = sent.join(shards, "conv").repartition("x").select("depth", "conv", "parent", "saved", *unknown)
    below = stored(_pass_up(sharded, waiting), "below")

    handed = below.join(tops.select("depth", "conv", "parent"), ["depth", "conv"]).groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("more"))
    crown_links = upper.join(as_parent(upper), up, "left")
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves")]
    above = _pass_up(crown_links.join(handed, ["depth", "conv"], "left").select(
        "depth", "conv", "parent", ((F.col("n_convs") - 1) * F.col("words") + F.coalesce("more", F.lit(0))).alias("saved"), *known).repartition(1), waiting)

    links = linked.unionByName(crown_links.select("conv", "depth", "parent"))
    totals = links.join(below.unionByName(above), ["depth", "conv"], "left")
    ends = stored(_ends(paths, ids), "ends")
    goes_on = F.col("ends_sha256").isNull().cast("long")
    return nodes.select(*NODE, "conv", "n_convs").join(ends, NODE, "left").join(totals, ["depth", "conv"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
        F.when(F.col("n_convs") == 1, goes_on).otherwise(F.col("children")).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
