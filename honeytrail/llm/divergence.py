"""How the sources of a language differ in the terms that they use.

Most distinct terms are rare, and a table of all of them outgrows the texts' real vocabulary many
times over.  So frequent terms are found by refining prefixes: the first bytes of all terms are
counted by documents, those that too few documents hold are discarded with everything that begins
with them, and the rest are extended to the next length, until whole terms remain.  What stays after
a level travels to the next one as a bitmap of fixed size.  Two prefixes that share a bit only keep a
term that the last, exact count discards.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeytrail.llm.texts import utf8_slices
from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

# Bytes of the prefixes that are counted before whole terms are.
LEVELS = (4, 8)
# Bits of the bitmap of prefixes that stay, 8 MB.
BITS = 1 << 26
SLICE_BYTES = 4 << 20
# Counters that a task holds before it sends them on, and prefixes whose bit it remembers.
HELD = 1_000_000
# Terms times sources that are compared at once.
COMPARED = 1 << 17

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


class Stayed(dict):
    """Whether a prefix of one language may have stayed, looked up in the bitmap and remembered."""

    def __init__(self, lang: str, bits: bytes):
        super().__init__()
        self.start, self.bits = zlib.crc32(lang.encode() + b"\0"), bits

    def __missing__(self, prefix: bytes) -> bool:
        at = zlib.crc32(prefix, self.start) % BITS
        self[prefix] = known = bool(self.bits[at >> 3] >> (at & 7) & 1)
        return known


def _bitmap(prefixes: DataFrame) -> bytes:
    """The bits of ``lang, term`` rows, gathered as pieces of a bitmap whose size doesn't depend on them."""
    number = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term")) % BITS + 1
    pieces = prefixes.select(number.alias("n")).groupBy(F.bitmap_bucket_number("n").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits"))
    found = {row.piece: bytes(row.bits) for row in pieces.collect()}
    width = 4096
    return b"".join(found.get(i + 1, bytes(width)) for i in range(BITS // 8 // width))


def _counts(docs: DataFrame, length: int | None, before: int | None, bits: bytes | None) -> DataFrame:
    """``lang, source, term, docs, n``: parts of how many documents hold a term, and how often it occurs.

    With a ``length``, terms are cut to it, and only documents are counted, for all sources of a
    language together.  Terms whose first ``before`` bytes were discarded are not sent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stayed: dict[str, Stayed] = {}
        holding, occurring = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), held in holding.items():
                terms = list(held)
                if shared.value is not None:
                    keep = stayed.setdefault(lang, Stayed(lang, shared.value))
                    terms = [term for term in terms if keep[term[:before]]]
                    if len(keep) > HELD:
                        del stayed[lang]
                often = occurring.get((lang, source), held)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()),
                     *(pa.array(list(map(counts.__getitem__, terms)), pa.int64()) for counts in (held, often))],
                    names=["lang", "source", "term", "docs", "n"])
            holding.clear()
            occurring.clear()

        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            for text, lang, source in zip(texts, part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                terms = text.translate(_TERMS).split()
                if length is None:
                    holding[lang, source].update(set(terms))
                    occurring[lang, source].update(terms)
                else:
                    holding[lang, ""].update({term[:length] for term in set(terms)})
            if sum(map(len, holding.values())) > HELD:
                yield from counted()
        yield from counted()

    return docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term binary, docs bigint, n bigint")


def frequent_terms(docs: DataFrame, least: int, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``lang, source, term, n``: occurrences of each term that at least ``least`` documents of its language hold.

    A row stands for one source that has the term.  ``docs`` has ``text, lang, source``, none of
    the last two NULL.
    """

    def kept(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least).select("lang", "term")

    before, bits = None, None
    for length in levels:
        before, bits = length, _bitmap(kept(_counts(docs, length, before, bits)))
    whole = _counts(docs, None, before, bits).groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    whole = stored(whole, "terms")
    return whole.join(kept(whole), ["lang", "term"]).select("lang", "source", "term", "n")


def _per_billion(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in a billion occurrences, exact for counts of any size."""
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"),
                           (total + 2 * terms).cast("decimal(20,0)")) + 1


def _between_sources(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed divergence of every two sources over the terms of ``rows``; what a source lacks has its ``none``."""
    number, none = (sources.column(c).to_numpy() for c in ("number", "none"))
    order = np.argsort(number)
    number, none = number[order], none[order]
    codes = rows.column("term").combine_chunks().dictionary_encode()
    shares = np.tile(none, (len(codes.dictionary), 1))
    shares[codes.indices.to_numpy(), np.searchsorted(number, rows.column("number").to_numpy())] = rows.column("p").to_numpy()
    sums = [((shares - own) ** 2 // (shares + own)).sum(axis=0) for own in (shares[:, i : i + 1] for i in range(len(number)))]
    return pa.table({"number": np.repeat(number, len(number)), "other": np.tile(number, len(number)), "value": np.concatenate(sums).astype("i8")})


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Shares are smoothed and counted in billionths over the terms that at least ``least`` documents
    of the language hold; the divergence of shares p and q is (p - q)^2 / (p + q), rounded down.
    Part ``pair`` compares a source with every other source of its language over all these terms.
    Part ``term`` lists up to ``top`` terms that are more frequent in the source than in the whole
    language.  NULL texts, languages and sources count as empty ones.  A source without such terms
    still has its pairs, and a language without any has pairs of value 0.  No documents, no rows.
    """
    named = docs.select("text", *[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")])
    terms = stored(frequent_terms(named, least, levels), "frequent")
    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    v, total = F.coalesce("v", F.lit(0)), F.coalesce("total", F.lit(0))
    groups = (
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.monotonically_increasing_id().alias("number"), v.alias("v"), total.alias("total"), "lang_total",
                F.when(v > 0, _per_billion(F.lit(0), total, v)).alias("none")))
    groups = stored(groups, "groups")
    shares = terms.join(groups, ["lang", "source"]).withColumn("p", _per_billion(F.col("n"), F.col("total"), F.col("v")))

    pieces = groups.groupBy("lang").agg(F.ceil(F.max("v") * F.count(F.lit(1)) / COMPARED).alias("pieces"))
    own = shares.join(pieces, "lang").select("lang", F.pmod(F.xxhash64("term"), "pieces").alias("piece"), "term", "number", "p")
    facing = groups.join(pieces, "lang").filter("v > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), "number", "none").toDF("lang", "piece", "number", "none")
    sums = own.groupBy("lang", "piece").cogroup(facing.groupBy("lang", "piece")).applyInArrow(
        _between_sources, "number bigint, other bigint, value bigint").groupBy("number", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = groups.select("lang", "source", "number").join(others, "lang").filter("number != other").join(sums, ["number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    q = _per_billion(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    more = shares.join(whole, ["lang", "term"]).withColumn("q", q).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).filter(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return source_divergence(read_table(spark, folder, "documents"), least=10, top=10)
