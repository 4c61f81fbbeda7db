"""Token ids of documents in ORC files, in ascending order of document id.

Spark deals the texts out by ranges of ``doc_id``; each task writes one file whose stripes carry
run-length encoded ids, row indexes and a Bloom filter on ``doc_id``.  A reader that wants some
documents skips the stripes that can't hold them, and large files are read stripe by stripe in
parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from honeytrail.llm.texts import utf8_slices
from honeytrail.sources import read_table
from honeytrail.sources.scratch import scratch_folder, stored

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}
SLICE_BYTES = 2 << 20
# New words that are encoded as one text.
JOINED = 500
# Pieces of text whose ids a Python worker remembers, and how many of them stay when it makes room:
# the first, because frequent words come early.
REMEMBERED, KEPT = 600_000, 300_000

# The white space that the tokenizer knows, and what it never cuts within: a run of other characters
# with the space before it, or white space up to that.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")


class Encoder:
    """Encodes texts piece by piece with a byte-level BPE tokenizer, and remembers the pieces.

    The tokenizer splits a text before it merges anything, and always before a space that stands
    alone between two words.  So the ids of a text are those of its pieces, one after the other.
    A text that spells out one of the tokenizer's added tokens is split there first, so it is
    encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        space = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" ")[0][0]
        self.leads = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self.words: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        Many words are encoded as one text, and its ids are cut where a token begins with a space.
        """
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        found: list[bytes] = []
        for group, joined in zip(groups, self._ids([" " + " ".join(group) for group in groups]), strict=True):
            cuts = np.flatnonzero(self.leads[np.frombuffer(joined, "<i4")]) * 4
            if len(cuts) == len(group):
                found += [joined[a:b] for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(joined)], strict=True)]
            else:  # an added token took a space to itself
                found += self._ids([" " + w for w in group])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words = dict(islice(self.words.items(), KEPT))
        words = self.words
        split = [t.split(" ") for t in texts]
        starts = [s.pop(0) for s in split]
        new = set().union(*split).difference(words)
        clean = [w for w in new if w and w.strip(WHITE) == w]
        words.update(dict.fromkeys(new))
        words.update(zip(clean, self._word_ids(clean), strict=True))
        found = []
        for text, start, first, rest in zip(texts, starts, self._ids(starts), split, strict=True):
            if self._adds(text):
                found += self._ids([text])
                continue
            try:
                found.append(first + b"".join(map(words.__getitem__, rest)) if start.strip(WHITE) == start else self._careful(text))
            except TypeError:  # a word with white space at its edge, which has no ids of its own
                found.append(self._careful(text))
        return found

    def _careful(self, text: str) -> bytes:
        return b"".join(self._ids(PIECE.findall(text)))

    def _adds(self, text: str) -> bool:
        return any(token in text for token in self.added)


_encoders: dict[int, Encoder] = {}


def worker_encoder(definition: str) -> Encoder:
    """This worker's encoder, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Write ``doc_id, before, ids`` for every row of ``docs`` (``doc_id, text``) as ORC files.

    ``definition`` is the tokenizer's JSON text.  Each document ends with ``end_id``; a NULL or
    empty text has only that.  ``before`` counts the ids in front of the document in its file.  The
    files, in order of their least ``doc_id``, hold the documents in ascending order, NULL first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, end = 0, np.array([end_id], "<i4").tobytes()
        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            ids = [own + end for own in worker_encoder(definition).encode([t.decode() for t in texts])]
            ends = np.cumsum([0, *(len(own) // 4 for own in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(before + ends[:-1]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                names=["doc_id", "before", "ids"])
            before += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One file for each task, whatever the session says, as ``before`` counts through the task's rows.
    writer = ordered.mapInArrow(encode, "doc_id bigint, before bigint, ids array<int>").write
    writer.options(**ORC_OPTIONS, maxRecordsPerFile=0).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, before, ids`` of written files; a filter on ``doc_id`` skips stripes that can't match."""
    return spark.read.schema("doc_id bigint, before bigint, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in written files.

    ``start`` counts the ids of all documents before it, over all files; the checksum is over the
    ids as little-endian 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4", copy=False)) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
                                             names=["file", "doc_id", "before", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "before", "ids")
    found = stored(rows.mapInArrow(digest, "file string, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"), "digests")
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "bases")
    return found.join(bases, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write them, and index what the files hold.

    ``tokenizer`` is a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, definition)
    return token_index(spark, path)
