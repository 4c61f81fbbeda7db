"""Bursts of attacks with a beginning and an end."""

from __future__ import annotations

from math import inf, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def burst_hours(counts: list[int], factor: float = 3.0) -> list[bool]:
    """Which hours belong to a burst, by the cheapest choice of states for all hours.

    An hour costs r - x ln r for its x sessions, with r the mean of all hours, or ``factor`` times the
    mean in a burst.  Entering a burst costs the logarithm of the number of hours; leaving it is free.
    Only the difference between the two states matters.  On ties, the fewest burst hours win.
    """
    mean, enter = sum(counts) / len(counts), log(len(counts))
    normal, burst = (0.0, 0), (inf, 0)  # cost and burst hours of the cheapest choice that ends in each state
    before = []  # was the hour before in a burst, if this one is normal, and if it is in a burst?
    for x in counts:
        entered = (normal[0] + enter, normal[1])
        before.append((burst < normal, burst < entered))
        cost, hours = min(burst, entered)
        normal, burst = min(normal, burst), (cost + (factor - 1) * mean - x * log(factor), hours + 1)
    states, state = [], burst < normal
    for if_normal, if_burst in reversed(before):
        states.append(state)
        state = if_burst if state else if_normal
    return states[::-1]


def attack_bursts(sessions: DataFrame) -> DataFrame:
    """Runs of hours with far more sessions than usual: ``burst_start, burst_end, sessions``.

    Spark counts the sessions of each UTC hour; the series itself has one row per hour of the
    collection and is judged in one piece.
    """
    hour = F.floor(F.unix_micros("start_time") / _HOUR).alias("hour")
    hourly = sessions.filter("start_time IS NOT NULL").groupBy(hour).agg(F.count(F.lit(1)).alias("n"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        series = rows.set_index("hour")["n"]
        series = series.reindex(range(series.index.min(), series.index.max() + 1), fill_value=0)
        burst = pd.Series(burst_hours(series.tolist()), index=series.index)
        runs = series[burst].groupby((~burst).cumsum()[burst])
        return pd.DataFrame([(run.index[0], run.index[-1] + 1, run.sum()) for _, run in runs], columns=["first", "after", "sessions"])

    found = hourly.groupBy().applyInPandas(find, "first bigint, after bigint, sessions bigint")
    return found.select(F.timestamp_micros(F.col("first") * _HOUR).alias("burst_start"), F.timestamp_micros(F.col("after") * _HOUR).alias("burst_end"), "sessions")
