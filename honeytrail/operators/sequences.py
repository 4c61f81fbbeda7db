"""The order in which attackers use techniques."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeytrail.functions.time import parse_event_time
from honeytrail.sources.scratch import stored


def technique_sequences(tagged: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of different techniques that at least ``percent`` of all sessions follow: ``techniques, sessions``.

    ``tagged`` holds :func:`honeytrail.operators.techniques.tag_commands` rows.  Sequences grow by one
    technique at a time from those that are frequent already.  For each session and sequence only the
    earliest time at which it was complete is kept, as any continuation of a later one also continues it.
    """
    at = parse_event_time(F.col("ts_raw")).alias("t")
    used = stored(tagged.select("session_id", "technique_id", at).filter("session_id IS NOT NULL AND t IS NOT NULL").distinct(), "techniques")
    least = percent * used.select("session_id").distinct().count()
    following = used.select("session_id", F.col("technique_id").alias("next"), F.col("t").alias("next_t"))
    complete = used.groupBy("session_id", F.array("technique_id").alias("techniques")).agg(F.min("t").alias("t"))
    found = []
    while True:
        longer = F.concat("techniques", F.array("next")).alias("techniques")
        grown = complete.join(following, "session_id").filter("next_t > t AND NOT array_contains(techniques, next)").groupBy("session_id", longer).agg(F.min("next_t").alias("t"))
        grown = stored(grown, "sequences")
        frequent = stored(grown.groupBy("techniques").agg(F.count(F.lit(1)).alias("sessions")).filter(F.col("sessions") * 100 >= least), "frequent")
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        complete = grown.join(frequent.select("techniques"), "techniques", "left_semi")
