"""Stored event tables: idempotent, restartable loads of log lines into Parquet.

A store is a folder on shared storage.  Each load writes folders of its own, and a ledger says which
loads count::

    <root>/<table>/load=<load>/day=<yyyy-MM-dd>/*.parquet
    <root>/_ledger/<epoch>-<number>.json    one small file for each finished load or merge

The tables are ``opens`` and ``closes`` (one row per session and line that a load saw first or last),
``login_attempts``, ``commands`` and, on request, ``downloads``.  A load counts once its ledger file
stands, with all of its tables at once; what a stopped load left behind is never read, and a later
load redoes the work.  A load appends only keys that the store doesn't hold yet (a null-safe anti
join), which makes re-running a load, or loading overlapping lines, a no-op.  The UTC day is part of
every key that fixes it (a timestamp text fixes its day), and the ledger keeps each load's days, so the
anti join reads only the stored days the load touches, from the loads that had them.  One process at a time may write to a store; any number may read it.

Sessions are never updated in place: a load records the last close it saw per session with its load
number, and :meth:`EventStore.sessions` joins every open to the latest close in line order across all
loads.  A close read before its connect is therefore applied as soon as the connect is stored.

Months of short loads leave many small files.  :meth:`EventStore.compact` writes all rows anew with
few files for each day, then switches readers over with one ledger file.  That file begins a new
epoch, so readers stop looking at the ledger's older files too.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeytrail.functions import decimal_number, parse_event_time, utc_day
from honeytrail.operators import events as ev
from honeytrail.sources import parse_log_lines
from honeytrail.sources.files import file_names, remove_folder, replace_file, write_text

# What a load fills unless told otherwise; ``downloads`` is filled on request.
TABLES = ["opens", "closes", "login_attempts", "commands"]

_STR, _TS, _LONG, _INT, _DBL = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


# Stored columns of each table, without the day that partitions it.
SCHEMAS = {
    "opens": _schema(
        ("session_id", _STR), ("src_ip", _STR), ("start_time", _TS), ("ts_raw", _STR),
        ("file_name", _STR), ("line_no", _LONG),
    ),
    "closes": _schema(
        ("session_id", _STR), ("end_time", _TS), ("duration_ms", _DBL),
        ("file_name", _STR), ("line_no", _LONG), ("load_no", _LONG),
    ),
    "login_attempts": _schema(
        ("session_id", _STR), ("username", _STR), ("password", _STR), ("success", _INT),
        ("timestamp", _TS), ("ts_raw", _STR),
    ),
    "commands": _schema(("session_id", _STR), ("command", _STR), ("timestamp", _TS), ("ts_raw", _STR)),
    "downloads": _schema(("session_id", _STR), ("url", _STR), ("shasum", _STR), ("timestamp", _TS), ("ts_raw", _STR)),
}

# Columns that identify a stored row; a load appends only rows whose key is new.
# Opens, like closes, are kept per connect line a load saw first; the earliest
# in line order wins when the table is read, so loads may arrive in any order.
KEYS = {
    "opens": ["day", "session_id", "_anon_ip", "_anon_ts", "file_name", "line_no"],
    "closes": ["day", "session_id", "file_name", "line_no"],
    "login_attempts": ["day", "session_id", "username", "password", "ts_raw"],
    "commands": ["day", "session_id", "command", "ts_raw"],
    "downloads": ["day", "session_id", "url", "shasum", "ts_raw"],
}

# Column whose UTC day partitions each table.
DAY_OF = {"opens": "start_time", "closes": "end_time", "login_attempts": "timestamp", "commands": "timestamp",
          "downloads": "timestamp"}

_ENTRY_SCHEMA = _schema(
    ("number", _LONG), ("folders", T.ArrayType(_STR)), ("lines_read", _LONG), ("events_processed", _LONG), ("lines_skipped", _LONG),
    ("days", T.ArrayType(_STR)))


# Where a load's files lie until each table has its own.
WRITTEN = "_written"


class StopLoad(Exception):
    """Raised by a progress callback to stop a load between two writes."""


class Ledger:
    """Which folders under ``root`` hold what is stored, as a series of small files.

    Each file adds folders.  The first file of an epoch names all folders that count, and readers look
    at the newest epoch only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "_ledger")
        self._known: dict[int, Row] = {}

    def _names(self) -> list[str]:
        names = [name for name in file_names(self.spark, self.path) if name.endswith(".json") and not name.startswith(".")]
        return [name for name in names if name[:6] == names[-1][:6]]

    def entries(self) -> list[Row]:
        """The entries of the newest epoch, oldest first: ``number``, the ``folders`` added, and what a load counted.

        ``days`` are the UTC days of a load's events, with an empty text for events of no day; NULL if unknown.

        An entry never changes, so each is read once.
        """
        numbers = {int(name[7:15]): name for name in self._names()}
        unread = [os.path.join(self.path, name) for number, name in numbers.items() if number not in self._known]
        if unread:
            self._known |= {row.number: row for row in self.spark.read.schema(_ENTRY_SCHEMA).json(unread).collect()}
        return [self._known[number] for number in sorted(numbers)]

    def folders(self) -> list[str]:
        """The folders that count, oldest first."""
        return [folder for row in self.entries() for folder in row.folders]

    def folders_of(self, days: list[str]) -> list[str]:
        """The folders that may hold rows of some days."""
        return [folder for row in self.entries() if row.days is None or not set(days).isdisjoint(row.days) for folder in row.folders]

    def next_number(self) -> int:
        names = self._names()
        return int(names[-1][7:15]) + 1 if names else 1

    def add(self, folder: str, **counts: int | list[str]) -> int:
        """Let a finished folder count from now on."""
        return self._write(self._names()[-1][:6] if self._names() else "000000", [folder], counts)

    def replace(self, folders: list[str]) -> int:
        """Let only these folders count from now on."""
        names = self._names()
        return self._write(f"{int(names[-1][:6]) + 1 if names else 0:06d}", folders, {})

    def _write(self, epoch: str, folders: list[str], counts: dict[str, int | list[str]]) -> int:
        number = self.next_number()
        write_text(self.spark, os.path.join(self.path, f"{epoch}-{number:08d}.json"), json.dumps({"number": number, "folders": folders, **counts}))
        self._known[number] = Row(*_ENTRY_SCHEMA.names)(number, folders, *map(counts.get, _ENTRY_SCHEMA.names[2:]))
        return number


def _with_open_key(opens: DataFrame) -> DataFrame:
    anonymous = F.col("session_id").isNull()
    return opens.withColumn("_anon_ip", F.when(anonymous, F.col("src_ip"))).withColumn(
        "_anon_ts", F.when(anonymous, F.col("ts_raw"))
    )


def _null_safe_anti(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key (NULLs equal) is not in ``stored``."""
    return new.alias("new").join(stored.alias("old"), F.expr(" AND ".join(f"new.{k} <=> old.{k}" for k in keys)), "left_anti")


class EventStore:
    """The stored sessions, login attempts and commands under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = Ledger(spark, root)
        self._made: set[str] = set()

    # Reading

    def loads(self) -> DataFrame:
        """The audit of every load since the last merge: lines read, events processed and lines skipped."""
        audits = [(row.number, row.lines_read, row.events_processed, row.lines_skipped) for row in self.ledger.entries() if row.lines_read is not None]
        return self.spark.createDataFrame(audits, "load_no bigint, lines_read bigint, events_processed bigint, lines_skipped bigint")

    def table(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """The rows of one stored table, with the ``day`` that partitions it."""
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("day", _STR)])
        paths = self._paths(name, self.ledger.folders() if folders is None else folders)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", os.path.join(self.root, name)).parquet(*paths)

    def _paths(self, name: str, folders: list[str]) -> list[str]:
        """Where those of some folders lie that hold rows of a table."""
        there = set(file_names(self.spark, os.path.join(self.root, name))) if folders else ()
        return [self._path(name, folder) for folder in folders if f"load={folder}" in there]

    def _path(self, name: str, folder: str) -> str:
        return os.path.join(self.root, name, f"load={folder}")

    def opens(self) -> DataFrame:
        """First stored connect per session id in line order (per address and time text if it has none)."""
        rows = _with_open_key(self.table("opens"))
        first = rows.groupBy("session_id", "_anon_ip", "_anon_ts").agg(
            F.min(F.struct("file_name", "line_no", "src_ip", "start_time")).alias("first")
        )
        return first.select("session_id", "first.src_ip", "first.start_time")

    def sessions(self) -> DataFrame:
        """Sessions table: every stored open with the latest stored close in line order."""
        opens = self.opens()
        closes = (
            self.table("closes")
            .filter(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.max(F.struct("file_name", "line_no", "end_time", "duration_ms")).alias("last"))
            .select("session_id", "last.end_time", "last.duration_ms")
        )
        keyed = opens.filter(F.col("session_id").isNotNull()).join(closes, "session_id", "left")
        anonymous = opens.filter(F.col("session_id").isNull()).select(
            "session_id", "src_ip", "start_time",
            F.lit(None).cast(_TS).alias("end_time"), F.lit(None).cast(_DBL).alias("duration_ms"),
        )
        return keyed.select(*ev.SESSION_COLUMNS).unionByName(anonymous.select(*ev.SESSION_COLUMNS))

    def login_attempts(self) -> DataFrame:
        return self.table("login_attempts").select(*ev.LOGIN_COLUMNS)

    def commands(self) -> DataFrame:
        return self.table("commands").select(*ev.COMMAND_COLUMNS)

    def orphan_closes(self) -> DataFrame:
        """Stored closes whose session has no stored connect yet, latest close per session."""
        opened = self.table("opens").filter(F.col("session_id").isNotNull()).select("session_id")
        return (
            self.table("closes")
            .join(opened, "session_id", "left_anti")
            .groupBy("session_id")
            .agg(F.max(F.struct("file_name", "line_no", "end_time", "duration_ms", "load_no")).alias("last"))
            .select("session_id", "last.end_time", "last.duration_ms", "last.load_no")
        )

    def table_counts(self) -> DataFrame:
        return ev.table_counts(self.sessions(), self.login_attempts(), self.commands())

    # Loading

    def _new_folder(self, kind: str, number: int) -> str:
        folder = f"{kind}-{number:08d}-{uuid.uuid4().hex[:8]}"
        self._made.add(folder)
        return folder

    def _new_rows(self, events: DataFrame, load_no: int) -> dict[str, DataFrame]:
        """The rows that valid events give each table."""
        connects = events.filter(F.col("eventid") == ev.CONNECT)
        first = (
            connects.filter(F.col("session").isNotNull())
            .groupBy("session")
            .agg(F.min(F.struct("file_name", "line_no", "src_ip", "timestamp")).alias("first"))
            .select(
                F.col("session").alias("session_id"), "first.src_ip",
                parse_event_time(F.col("first.timestamp")).alias("start_time"),
                F.col("first.timestamp").alias("ts_raw"), "first.file_name", "first.line_no",
            )
        )
        anonymous = (
            connects.filter(F.col("session").isNull())
            .groupBy("src_ip", "timestamp")
            .agg(F.min(F.struct("file_name", "line_no")).alias("first"))
            .select(
                F.lit(None).cast(_STR).alias("session_id"), "src_ip",
                parse_event_time(F.col("timestamp")).alias("start_time"),
                F.col("timestamp").alias("ts_raw"), "first.file_name", "first.line_no",
            )
        )
        closes = (
            events.filter((F.col("eventid") == ev.CLOSED) & F.col("session").isNotNull())
            .groupBy("session")
            .agg(F.max(F.struct("file_name", "line_no", "timestamp", "duration")).alias("last"))
            .select(
                F.col("session").alias("session_id"),
                parse_event_time(F.col("last.timestamp")).alias("end_time"),
                decimal_number(F.col("last.duration")).alias("duration_ms"),
                "last.file_name", "last.line_no", F.lit(load_no).cast(_LONG).alias("load_no"),
            )
        )
        return {
            "opens": first.unionByName(anonymous),
            "closes": closes,
            "login_attempts": ev.login_attempts(events),
            "commands": ev.command_rows(events),
            **({"downloads": ev.file_downloads(events)} if "url" in events.columns else {}),
        }

    def _unstored(self, name: str, rows: DataFrame, stored: list[str], days: list[str]) -> DataFrame:
        """The rows whose key is in none of the ``stored`` folders, which are read for ``days`` and for no day."""
        rows = rows.withColumn("day", utc_day(F.col(DAY_OF[name])))
        if self._paths(name, stored):
            old = self.table(name, stored).filter(F.col("day").isin(days) | F.col("day").isNull())
            if name == "opens":
                rows, old = _with_open_key(rows), _with_open_key(old)
            rows = _null_safe_anti(rows, old, KEYS[name])
        return rows

    def _write(self, tables: dict[str, DataFrame], folder: str, on_written: Callable[[str], None] | None) -> None:
        """Write the rows of all tables in one pass, then put each table's files in their place.

        Each day gets few files, however many tasks made its rows; large days are split.  A short load
        takes about as long as its number of passes, whatever they write.
        """
        kinds = {f.name: f.dataType for name in tables for f in SCHEMAS[name].fields}
        wide = _schema(("table", _STR), ("day", _STR), *kinds.items())
        alike = [rows.withColumn("table", F.lit(name)).to(wide) for name, rows in tables.items()]
        written = os.path.join(self.root, WRITTEN, f"load={folder}")
        reduce(DataFrame.union, alike).hint("rebalance", "table", "day").write.partitionBy("table", "day").parquet(written)
        there = file_names(self.spark, written)
        for name in tables:
            if f"table={name}" in there:
                replace_file(self.spark, os.path.join(written, f"table={name}"), self._path(name, folder))
            if on_written is not None:
                on_written(name)
        remove_folder(self.spark, written)

    def load(
        self,
        lines: DataFrame,
        tables: Iterable[str] = TABLES,
        on_written: Callable[[str], None] | None = None,
    ) -> DataFrame:
        """Load log lines (``file_name, line_no, line``) into the stored tables.

        The lines are parsed once, for all tables and for the audit row that this returns.
        ``on_written`` is called with each table's name after its rows are in place and before the load
        counts; raising :class:`StopLoad` there stops the load.
        """
        tables = list(tables)
        load_no = self.ledger.next_number()
        folder = self._new_folder("load", load_no)
        parsed = parse_log_lines(lines, more=("url", "shasum") if "downloads" in tables else ()).persist()
        try:
            # The days of all events at once, so that no table's rows are made twice.
            day = F.coalesce(utc_day(parse_event_time(F.col("timestamp"))), F.lit(""))
            *counts, days = ev.ingest_report(parsed, F.collect_set(day).alias("days")).first()
            stored = self.ledger.folders_of(days)
            new_rows = self._new_rows(parsed.filter("is_valid"), load_no)
            self._write({name: self._unstored(name, new_rows[name], stored, days) for name in tables}, folder, on_written)
        finally:
            parsed.unpersist()
        self.ledger.add(folder, **dict(zip(("lines_read", "events_processed", "lines_skipped"), counts)), days=days)
        return self.loads().filter(F.col("load_no") == load_no)

    # Merging

    def data_files(self, name: str) -> int:
        """How many data files the store keeps for a table."""
        return len(self.table(name).inputFiles())

    def compact(self, on_written: Callable[[str], None] | None = None) -> bool:
        """Merge the files of all loads, keeping every row, and say whether readers were switched over.

        Readers see the old files until the new ones are complete, and those who began before may
        finish, because the old files stay where they are.  :meth:`unused_folders` names them for
        removal.  A merge that would not leave fewer files is dropped.
        """
        old = self.ledger.folders()
        names = [name for name in SCHEMAS if self.data_files(name)]
        folder = self._new_folder("merged", self.ledger.next_number())
        if names:
            self._write({name: self.table(name, old) for name in names}, folder, on_written)
        fewer = all(len(self.table(name, [folder]).inputFiles()) <= self.data_files(name) for name in names)
        if len(old) > 1 and fewer:
            self.ledger.replace([folder])
        return len(old) > 1 and fewer

    def unused_folders(self) -> list[str]:
        """Folders that no new reader opens: replaced ones and those of stopped loads."""
        used = {f"load={folder}" for folder in self.ledger.folders()}
        return [os.path.join(self.root, name, own) for name in (*SCHEMAS, WRITTEN) for own in file_names(self.spark, os.path.join(self.root, name)) if own not in used]

    def remove_unused(self) -> None:
        """Remove those unused folders that this object made itself; call it when no reader is left in them.

        Folders of earlier runs stay, for whoever looks after the storage.
        """
        for path in self.unused_folders():
            if os.path.basename(path).removeprefix("load=") in self._made:
                remove_folder(self.spark, path)
