"""The seven dashboard panels as JSON documents.

Each panel is one row ``panel, payload``: the summary as an object, the time
chart and the top lists as arrays of row objects in their report order, and
the attacker infrastructure panel as an object holding the top organisations
and the hosting split.  Every panel is a bounded result (ten rows, or one row
per day), so gathering its rows into one array is a small aggregate.  NULL
values are written as JSON null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeytrail.operators import reports

JSON_OPTIONS = {"ignoreNullFields": "false"}

PANELS = ["summary", "attempts_over_time", "top_ips", "top_credentials", "top_commands", "top_countries",
          "attacker_infra"]


def _json(col: Column) -> Column:
    return F.to_json(col, JSON_OPTIONS)


def _ordered_rows() -> Column:
    """Aggregate expression: the ranked ``_row`` structs as one array in ``_rank`` order."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("_row")))), lambda x: x["_row"]
    )


def _array_panel(name: str, rows: DataFrame, order: list[Column]) -> DataFrame:
    ranked = rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("_rank"), F.struct(*rows.columns).alias("_row")
    )
    return ranked.agg(_json(_ordered_rows()).alias("payload")).select(
        F.lit(name).alias("panel"), "payload"
    )


def _array_value(rows: DataFrame, order: list[Column]) -> DataFrame:
    ranked = rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("_rank"), F.struct(*rows.columns).alias("_row")
    )
    return ranked.agg(_ordered_rows().alias("rows"))


def _top_order(keys: list[str]) -> list[Column]:
    return [F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in keys]]


def panels(sessions: DataFrame, logins: DataFrame, commands: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Seven rows ``panel, payload`` with the dashboard's JSON documents."""
    summary = reports.summary(sessions, logins)
    summary_panel = summary.select(F.lit("summary").alias("panel"), _json(F.struct(*summary.columns)).alias("payload"))
    arrays = [
        _array_panel("attempts_over_time", reports.attempts_over_time(logins), [F.col("day").asc_nulls_first()]),
        _array_panel("top_ips", reports.top_ips(sessions), _top_order(["ip"])),
        _array_panel("top_credentials", reports.top_credentials(logins), _top_order(["username", "password"])),
        _array_panel("top_commands", reports.top_commands(commands), _top_order(["command"])),
        _array_panel("top_countries", reports.top_countries(sessions, ip_geo), _top_order(["country"])),
    ]
    panel = F.lit("attacker_infra").alias("panel")
    orgs = _array_value(reports.top_orgs(sessions, ip_geo), _top_order(["org"])).select(panel, "rows")
    split = reports.hosting_split(sessions, ip_geo).select(panel, "hosting_count", "residential_count")
    infra = orgs.join(split, "panel").select(
        F.lit("attacker_infra").alias("panel"),
        _json(F.struct(F.col("rows").alias("top_orgs"), "hosting_count", "residential_count")).alias("payload"),
    )
    result = summary_panel
    for part in arrays + [infra]:
        result = result.unionByName(part)
    return result


def all_reports(sessions: DataFrame, logins: DataFrame, commands: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Eleven rows ``report, payload``: the seven panels and four ad hoc reports as arrays of row objects."""
    adhoc = [
        _array_panel("adhoc_credentials", reports.top_credentials(logins, 5), _top_order(["username", "password"])),
        _array_panel("adhoc_commands", reports.top_commands(commands, 5), _top_order(["command"])),
        _array_panel("sessions_by_hour", reports.sessions_by_hour(sessions), [F.col("hour").asc_nulls_first()]),
        _array_panel("sessions_by_day", reports.sessions_by_day(sessions), [F.col("day").asc_nulls_first()]),
    ]
    return reduce(DataFrame.unionByName, adhoc, panels(sessions, logins, commands, ip_geo)).withColumnRenamed("panel", "report")
