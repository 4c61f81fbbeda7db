"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words.  Where the target is a multiple of the source and more,
all its documents are taken that many whole times; this part is certain.  What is left is a sample
in which longer documents have better chances, growing with the root of their length, as long
connected text is rarer.  Documents so long that their chance would pass 1 are certain too.  Each
other one gets a random number ``u`` from a hash of its id and the rank ``odds(u) / odds(p)``, where
``p`` is its chance, and the lowest ranks are taken until the target is full.  Ranks are summed in
buckets first, so no source is ever sorted in one place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeytrail.llm.texts import word_count
from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

# Documents of a source that share one bucket of ranks, on average.
BUCKET = 200
# A smaller part of a copy is none.
CERTAIN = 1e-9


def source_targets(sources: DataFrame, most_copies: float = 3.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target`` with more columns kept, from ``source, source_size``.

    The sources, by code point and NULL last, weigh ``weights`` in turn and share the size of all.
    No target is above ``most_copies`` times its source; what that leaves over goes to the others by
    weight.  In order of the level at which they fill up, a source is full if the level that all
    later ones could still reach lies above its own.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    full = F.col("source_size") * F.lit(most_copies)
    filled = weighed.withColumn("full", full).withColumn("fills_at", full / F.col("weight"))
    order = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    reached = filled.withColumn("level", level).withColumn("turn", F.row_number().over(order))
    last = F.min_by(F.col("level"), F.when(F.col("level") <= F.col("fills_at"), F.col("turn"))).over(everything)
    return reached.withColumn("target", F.least("full", F.coalesce(last * F.col("weight"), F.col("full")))).drop(
        "weight", "full", "fills_at", "level", "turn")


def _pull(size: Column) -> Column:
    """How strongly a document of this many words is drawn, before scaling to its source's target."""
    return F.sqrt(F.greatest(size, F.lit(1)).cast("double"))


def sampling_chances(by_size: DataFrame) -> DataFrame:
    """``source, scale, longest, room`` from ``source, gap, size, documents``, one row for each length in a source.

    ``gap`` is how many words the sample should bring.  Documents of more than ``longest`` words are
    certain and leave ``room``; the others have the chance ``scale`` times their pull, and fill it on
    average.  The lengths of a source are sorted in one place, its documents are not.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"))
    words = F.col("size") * F.col("documents")
    longer = F.coalesce(F.sum(words).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pulls = F.sum(words * _pull(F.col("size"))).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tried = by_size.filter("size > 0").select("source", "size", (F.col("gap") - longer).alias("room"), pulls.alias("pulls"))
    fits = tried.withColumn("scale", F.col("room") / F.col("pulls")).filter(F.col("scale") * _pull(F.col("size")) <= 1 + CERTAIN)
    return fits.groupBy("source").agg(F.max(F.struct("size", "scale", "room")).alias("at")).select(
        "source", "at.scale", F.col("at.size").alias("longest"), "at.room")


def _rank(chance: Column) -> Column:
    """Rank of a document among those of its source, mapped from all positive numbers to 0..1."""
    chance = F.least(F.greatest(chance, F.lit(CERTAIN)), F.lit(1.0))
    u = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    rank = u / (1 - u) * (1 - chance) / chance
    return rank / (1 + rank)


def _bucket(rank: Column, documents: Column) -> Column:
    return F.floor(rank * F.ceil(documents / F.lit(BUCKET)))


def _fill(close: pd.DataFrame) -> pd.DataFrame:
    """From the bucket in which a source's target fills up, the documents that still fit.

    Lowest rank first, passing over those too large; then the one that brings the sum closest.
    """
    room, taken, left = float(close["room"].iloc[0]), [], []
    for row in close.sort_values(["rank", "doc_id", "size"]).itertuples():
        if row.size <= room:
            taken.append(row.doc_id)
            room -= row.size
        else:
            left.append((row.size, row.doc_id))
    over = min(((size - room, doc_id) for size, doc_id in left), default=(room, None))
    if over[0] < room:
        taken.append(over[1])
    return pd.DataFrame({"own": close["own"].iloc[:1], "extra": [taken]})


def plan_mix(sizes: DataFrame, most_copies: float = 3.0) -> DataFrame:
    """What each source gives, from ``doc_id, source, size`` of all documents; one row per source.

    ``whole`` copies of every document, one more of those with more than ``longest`` words, one more of
    those whose rank lies in a bucket before ``cut``, and one more of the few listed in ``extra``.
    """
    by_size = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    sources = by_size.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sources, most_copies).withColumn("whole", F.floor(ratio + CERTAIN)).withColumn("part", ratio - F.col("whole")), "targets")
    partly = targets.filter(F.col("part") > CERTAIN).select(F.col("source").alias("own"), (F.col("part") * F.col("source_size")).alias("gap"))
    chances = sampling_chances(by_size.join(partly, F.col("source").eqNullSafe(F.col("own"))))
    drawn = stored(
        chances.withColumnRenamed("source", "own").join(targets.select("source", F.col("documents").alias("of_source")), F.col("source").eqNullSafe(F.col("own")))
        .drop("source"), "chances")
    rank = _rank(F.col("scale") * _pull(F.col("size")))
    ranked = (
        sizes.join(drawn, F.col("source").eqNullSafe(F.col("own")) & (F.col("size") <= F.col("longest")))
        .select("doc_id", "source", "size", F.col("room").alias("gap"), rank.alias("rank"), _bucket(rank, F.col("of_source")).alias("bucket"))
    )
    running = Window.partitionBy("source").orderBy("bucket")
    sums = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    cuts = (
        sums.withColumn("upto", F.sum("words").over(running)).filter("upto > gap")
        .groupBy("source").agg(F.min(F.struct("bucket", (F.col("gap") - F.col("upto") + F.col("words")).alias("room"))).alias("at"))
        .select(F.col("source").alias("own"), F.col("at.bucket").alias("cut"), "at.room")
    )
    cuts = stored(cuts, "cuts")
    close = ranked.join(cuts, F.col("source").eqNullSafe(F.col("own")) & (F.col("bucket") == F.col("cut"))).groupBy("own", "doc_id").agg(
        F.sum("size").alias("size"), F.min("rank").alias("rank"), F.first("room").alias("room"))
    extra = close.groupBy("own").applyInPandas(_fill, "own string, extra array<bigint>")
    plan = (
        targets.join(drawn.select(F.col("own").alias("drawn_own"), "scale", "longest"), F.col("source").eqNullSafe(F.col("drawn_own")), "left")
        .join(cuts.withColumnRenamed("own", "cut_own"), F.col("source").eqNullSafe(F.col("cut_own")), "left")
        .join(extra, F.col("source").eqNullSafe(F.col("own")), "left")
    )
    return stored(plan.select(F.col("source").alias("of"), "source_size", "target", "documents", "whole", "scale", "longest", "cut", "extra"), "mix")


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``docs`` has the ``doc_id, source, size`` that the plan was made from.  Input columns with the added names
    are replaced.  Rows with one ``doc_id`` and size are taken alike, so those without an id need one first.
    """
    names = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    plan = plan.select(F.struct("*").alias("_plan"))
    p = F.col("_plan")
    bucket = _bucket(_rank(p.scale * _pull(F.col("size"))), p.documents)
    sampled = p.scale.isNotNull() & (
        (F.col("size") > p.longest) | p.cut.isNull() | (bucket < p.cut) | (bucket == p.cut) & F.array_contains(p.extra, F.col("doc_id")))
    return docs.join(plan, F.col("source").eqNullSafe(p.of)).select(
        *names, p.source_size.alias("source_size"), p.target.alias("target"), (p.whole + F.when(sampled, 1).otherwise(0)).alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    Documents without an id are drawn one by one, by their place in the table.
    """
    docs = read_table(spark, folder, "documents")
    place = F.coalesce(F.col("doc_id"), -1 - F.monotonically_increasing_id())
    sizes = stored(docs.select(F.col("doc_id").alias("id"), place.alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix(sizes, plan_mix(sizes))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
