"""Small files and folders in whatever store Spark reads, by the paths that Spark takes."""

from __future__ import annotations

from functools import lru_cache
from types import SimpleNamespace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def read_from(uri: str = "_metadata.file_path") -> Column:
    """The file that a row was read from, written as Spark takes paths (its metadata has it as an encoded URI)."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


@lru_cache(maxsize=1)
def _classes(jvm) -> SimpleNamespace:
    """Hadoop's file classes; finding one by its name takes longer than most calls to it."""
    fs = jvm.org.apache.hadoop.fs
    return SimpleNamespace(Path=fs.Path, FileContext=fs.FileContext, Rename=getattr(fs, "Options$Rename"), FsPermission=fs.permission.FsPermission)


def _context(spark: SparkSession, path: str):
    """Hadoop's file context for a path, the path itself, and the classes beside them."""
    fs = _classes(spark.sparkContext._jvm)
    where = fs.Path(path)
    return fs.FileContext.getFileContext(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri()), where, fs


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's files and folders in ascending order; none if there is no such folder."""
    context, where, _ = _context(spark, folder)
    if not context.util().exists(where):
        return []
    return sorted(status.getPath().getName() for status in context.util().listStatus(where))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new name; a file that has it already is replaced in the same step."""
    context, where, fs = _context(spark, source)
    options = spark.sparkContext._gateway.new_array(fs.Rename, 1)
    options[0] = fs.Rename.OVERWRITE
    context.mkdir(fs.Path(target).getParent(), fs.FsPermission.getDirDefault(), True)
    context.rename(where, fs.Path(target), options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all."""
    _, where, fs = _context(spark, path)
    unfinished = f"{where.getParent()}/.{where.getName()}"
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(fs.Path(unfinished), True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    replace_file(spark, unfinished, path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made itself."""
    context, where, _ = _context(spark, folder)
    context.delete(where, True)
