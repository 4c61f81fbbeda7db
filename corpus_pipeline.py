"""From raw documents to balanced training shards, stage by stage.

Each stage takes the session, the documents that the one before it kept and the data folder, and
works on whole texts.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.llm.decontaminate import find_leaks
from honeytrail.llm.language import UNKNOWN, identify_language, train_language_model
from honeytrail.llm.mixing import mix, plan_mix
from honeytrail.llm.sharding import shard_documents
from honeytrail.llm.simhash import near_duplicates
from honeytrail.llm.texts import word_count
from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language the network can name; those without any letter go.

    If no document tells its language, there is nothing to learn from, and all stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    named = identify_language(docs.select("text", rest), model)
    return named.filter(F.col("lang_pred") != UNKNOWN).select("text", "rest.*").select(*docs.columns)


def _with_keys(docs: DataFrame) -> DataFrame:
    """``key, row``: every row with a number of its own, as a ``doc_id`` may be missing or occur twice.

    The numbers are stored with the rows, so that they stay the same however often they are read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, one row: that with the smallest id, or any if none has an id."""
    keyed = _with_keys(docs)
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle=4, distance=4)
    groups = stored(found.select(F.col("doc_id").alias("key"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key")
    first = groups.join(keyed.select("key", "row.doc_id"), "key").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = stored(groups.select("key").join(first.select("first.key"), "key", "left_anti"), "copies")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even a slightly edited one."""
    keyed = _with_keys(docs)
    leaks = find_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"), read_table(spark, folder, "benchmark"))
    found = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    return keyed.join(found, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, one row for each copy."""
    keyed = _with_keys(docs)
    own = [F.col("key").alias("doc_id"), F.col("row.source").alias("source"), word_count(F.col("row.text")).alias("size")]
    plan = plan_mix(stored(keyed.select(*own), "sizes"))
    mixed = mix(keyed.select(*own, "row"), plan).filter("copies > 0")
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every row, in 24 shards of near equal bytes."""
    return shard_documents(docs, shards=24)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each result written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
