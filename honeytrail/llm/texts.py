"""What the text operators share: words, sizes and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
# carriage return: the same split that bytes.split() makes.
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL.

    Every word has one first character, so words are counted by deleting what can't start one.
    """
    starts = F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    plain = F.regexp_replace(starts, r"[\x20\x09-\x0D]++", "")
    return F.coalesce(F.length(plain), F.lit(0)).cast("long")


def utf8_slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in slices of about ``most`` bytes of ``column``, with its values as UTF-8 (NULL: empty).

    A slice has at least one row, so only a single text can be larger.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        sizes = [0 if v is None else v for v in pc.binary_length(values).to_pylist()]
        start = total = 0
        for i, size in enumerate([*sizes, most + 1]):
            if i > start and total + size > most:
                part = batch.slice(start, i - start)
                texts = part.column(part.schema.get_field_index(column)).cast(pa.large_binary()).to_pylist()
                yield part, [t or b"" for t in texts]
                start, total = i, 0
            total += size


def own_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that columns an input carries besides can't clash with new ones."""
    return df.select(*[df[name] for name in names])
