"""Table readers.

``log_lines`` is the sensors' log as one row per physical line
(``file_name``, ``line_no``, ``line``); line order is (``file_name``,
``line_no``) and settles every conflict between repeated events.  Raw daily
JSON Lines files can be read into the same shape with :func:`read_log_files`.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeytrail.sources.files import read_from

LOG_LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_log_lines(spark: SparkSession, folder: str, name: str = "log_lines") -> DataFrame:
    """A table of log lines of a data folder, projected to its three columns."""
    return read_table(spark, folder, name).select(*LOG_LINE_COLUMNS)


def read_log_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Raw JSON Lines log files under a path as ``file_name, line_no, line``; see :func:`number_lines`."""
    return number_lines(placed_lines(spark.read.option("recursiveFileLookup", "true").text(path)), root)


def placed_lines(text: DataFrame) -> DataFrame:
    """``path, block, value``: lines of text files with their file and the part of it that they were read from."""
    return text.select(read_from().alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(placed: DataFrame, root: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` of :func:`placed_lines`, numbered in the order that the sensor wrote.

    LF, CR or CRLF ends a line, and undecodable bytes are replaced, never dropped.  ``file_name`` is
    the path below ``root`` (the whole path if ``root`` is None).  Spark reads the rows of one part of a
    file one after another, so counting the parts is enough to number the lines of files of any size.
    """
    rows = placed.withColumn("row", F.monotonically_increasing_id())
    parts = rows.groupBy("path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    name = F.col("path") if root is None else F.substring_index("path", urlparse(root).path.rstrip("/") + "/", -1)
    begins = parts.select("path", "block", name.alias("file_name"), before.alias("before"))
    return rows.join(begins, ["path", "block"]).select(
        "file_name", (F.col("row") + F.col("before") + 1).alias("line_no"), F.make_valid_utf8("value").alias("line"))
