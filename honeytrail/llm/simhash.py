"""Near-duplicate documents by SimHash fingerprints, linked with the generalised pigeonhole rule.

Two fingerprints that differ in at most ``t`` bits must, for any split of the bits into parts with
thresholds that add up to ``t - parts + 1``, differ by no more than its threshold in some part.  A
part with threshold -1 is never looked at.  Bits that vary together go into the same part, and
dynamic programming spreads the thresholds so that the estimated work is least; the statistics
behind it cover every fingerprint.  What meets in a part is verified on all 64 bits.

Equal fingerprints are merged before anything is linked, and each meeting place reports only a
spanning forest of its links, so neither copies nor large groups of near copies give all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from honeytrail.llm.texts import utf8_slices
from honeytrail.operators.graph import connected_components
from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

BITS = 64
SEED = 42
SLICE_BYTES = 4 << 20
# Seconds that one more row to shuffle and one more pair to compare cost, for choosing thresholds.
ROW_COST, PAIR_COST = 2e-6, 3e-9
# Rows of one meeting place that a task takes; a larger one is compared block by block in many tasks.
BLOCK_ROWS = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the hashes of the word shingles.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])], "<u8")
    ones = np.zeros(BITS, "i8")
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            found = np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id bigint, fp bigint")


def _bit_counts(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how often both are set, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view("u1").reshape(-1, 8)
            bits = np.unpackbits(fp, axis=1, bitorder="little").astype("f4")
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1, dtype="i4")), pa.array(np.append(total.ravel(), n).astype("i8"))], names=["at", "n"])

    rows = codes.select("fp").mapInArrow(count, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for r in rows:
        counts[r["at"]] = r["n"]
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, those that vary together in one group."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _probes(bits: int, threshold: int) -> int:
    """How many values within half the threshold a part has; two values' neighbourhoods then meet."""
    return sum(math.comb(bits, r) for r in range((threshold + 1) // 2 + 1)) if threshold >= 0 else 0


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with the threshold of each, at the least estimated cost over all plans.

    The chance that two fingerprints differ in at most so many bits of a part follows from how
    often each bit is set.
    """
    p = both.diagonal() / max(n, 1)
    plans = []
    for parts in range(1, distance + 2):
        groups = _parts(both, n, parts)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            differ = np.array([1.0])
            for b in group:
                q = 2 * p[b] * (1 - p[b])
                differ = np.convolve(differ, [1 - q, q])
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for threshold in range(-1, distance - used + 1):
                    probes = _probes(len(group), threshold)
                    meet = differ[: 2 * ((threshold + 1) // 2) + 1].sum() if probes else 0.0
                    at = used + threshold + 1
                    new = cost + n * probes * ROW_COST + n * n / 2 * meet * probes**0.5 * PAIR_COST
                    if at not in step or new < step[at][0]:
                        step[at] = (new, [*chosen, threshold])
            best = step
        cost, chosen = best[distance + 1]
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _places(codes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``place, fp, node``: each fingerprint at every value near its own in each part."""
    masks, flips = [], []
    for group, threshold in plan:
        masks.append(sum(1 << b for b in group))
        flips.append([sum(1 << b for b in some) for r in range((threshold + 1) // 2 + 1) for some in combinations(group, r)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view("u8")
            for k, (mask, near) in enumerate(zip(masks, flips, strict=True)):
                for flip in near:
                    place = (fp & np.uint64(mask)) ^ np.uint64(flip)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(fp), k, "i4")), pa.array(place.view("i8")), batch.column(0), batch.column(1)],
                        names=["part", "place", "fp", "node"])

    return codes.select("fp", "node").mapInArrow(spread, "part int, place bigint, fp bigint, node bigint")


def _forest(fp: np.ndarray, node: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints within ``distance`` of each other, none closing a circle."""
    left = np.arange(len(fp))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= distance
            if near.any():
                found = left[near]
                yield np.full(len(found), node[at]), node[found]
                reached += found.tolist()
                left = left[~near]


def link_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between the nodes of distinct fingerprints ``fp, node``.

    Their connected components are those of all pairs at most ``distance`` bits apart.
    """
    n, both = _bit_counts(codes)
    places = _places(codes, plan_parts(n, both, distance))
    key = ["part", "place"]
    crowded = places.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_ROWS)
    crowded = stored(crowded.select(*key, F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "crowded")
    if crowded.isEmpty():
        placed = places.withColumn("pair", F.lit(0))
    else:
        block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block))
        placed = places.join(crowded, key, "left").select(
            *key, "fp", "node", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("pair"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype("i8") for i in range(5)])
            changes = np.flatnonzero((new[:3, 1:] != new[:3, :-1]).any(axis=0)) + 1
            if held and (held[-1][:3, -1] != new[:3, 0]).any():
                yield from _linked(np.concatenate(held, axis=1), distance)
                held = []
            if len(changes):
                yield from _linked(np.concatenate([*held, new[:, : changes[-1]]], axis=1), distance)
                held = []
            held.append(new[:, changes[-1] if len(changes) else 0 :])
        if held:
            yield from _linked(np.concatenate(held, axis=1), distance)

    return (
        placed.select("part", "place", "pair", "fp", "node").repartition("part", "place", "pair")
        .sortWithinPartitions("part", "place", "pair").mapInArrow(links, "a bigint, b bigint").distinct()
    )


def _linked(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal places of sorted ``part, place, pair, fp, node`` columns."""
    edges = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [rows.shape[1]]])
    shared = ends - starts > 1
    fp, a, b = rows[3].view("u8"), [], []
    two = ends - starts == 2
    first = starts[two]
    near = np.bitwise_count(fp[first] ^ fp[first + 1]) <= distance
    a.append(rows[4][first[near]])
    b.append(rows[4][first[near] + 1])
    for start, end in zip(starts[shared & ~two], ends[shared & ~two], strict=True):
        for left, right in _forest(fp[start:end], rows[4][start:end], distance):
            a.append(left)
            b.append(right)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their fingerprints differ in at most ``distance`` bits; the component
    is the smallest ``doc_id`` that links lead to.  NULL texts count as empty, and texts without
    words are linked to each other.  A component whose every ``doc_id`` is NULL has a NULL id.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "codes")
    # A fingerprint is its own node: it is never NULL, and no two share one as they may share a doc_id.
    components = connected_components(link_fingerprints(codes.withColumn("node", F.col("fp")), distance))
    linked = stored(components.withColumnRenamed("node", "fp").join(codes, "fp"), "linked")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = codes.join(linked.join(least, "component").select("fp", "least"), "fp", "left")
    return marked.join(named.select("fp", F.coalesce("least", "first").alias("component_id")), "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most 4 bits apart."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
