"""Join helpers for fact-to-dimension joins.

No join here carries a broadcast hint.  A hint skips Spark's size check, and
the geolocation dimension grows with the number of distinct source addresses.
Instead the plan leaves the choice to Spark: the optimizer broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks the real size after the shuffle (and splits
skewed partitions when it cannot broadcast).  Callers aggregate the fact side
per join key first wherever the result allows, so a hot address is one row by
the time it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join ``facts`` to a dimension on ``key`` (NULL keys never match)."""
    return facts.join(dimension, key, how)


def attach_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``rows``.

    ``one_row`` must be an aggregate without grouping keys, so it holds exactly one row whatever the
    input size, and the cross join adds no row.
    """
    return rows.crossJoin(one_row)
