"""Passages that occur more than once in a collection, removed word by word.

A window is a fixed number of consecutive words.  Its minimiser is the least hash among the short
word runs inside it, so equal windows have equal minimisers wherever they stand.  Consecutive
windows with one minimiser travel together as one packed string to the bucket of that minimiser;
there all windows are sorted, and those with an equal neighbour are repeated.  A string that a task
meets more than once needs no verdict: the task sends it once, for others to compare with, and keeps
its places out of the bucket.  So a passage that a third of all documents share adds to its bucket one
string for each few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.llm.texts import utf8_slices
from honeytrail.sources import read_table
from honeytrail.sources.scratch import stored

SLICE_BYTES = 8 << 20
# Bytes of text whose windows one bucket counts; packed strings overlap, so it receives about three times that.
BUCKET_BYTES = 6 << 20
# Words of the runs that minimisers are chosen from.
RUN = 8
# Stands for the place, a text and a word, of a string that a task met more than once.
MANY = (0, -1)
# Bytes hashed at once.
HASHED = 1 << 20

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype="u8")


def _mixed(x: np.ndarray, by: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * by
    x = (x ^ (x >> np.uint64(29))) * _M3
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2**64, and those of its inverse."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)]), dtype="u8") for b in (base, inverse))


_BYTE_POWERS = _powers(_M1, HASHED)


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``text[start:end]``."""
    hashes = np.empty(len(starts), "u8")
    at = 0
    while at < len(starts):
        to = max(int(np.searchsorted(ends, starts[at] + HASHED, side="right")), at + 1)
        a, b = starts[at], ends[to - 1]
        if b - a > HASHED:
            hashes[at] = np.frombuffer(sha256(text[a:b].tobytes()).digest()[:8], "u8")[0]
        else:
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[text[a:b]] * _BYTE_POWERS[0][: b - a], dtype="u8")])
            s, e = starts[at:to] - a, ends[at:to] - a
            hashes[at:to] = (sums[e] - sums[s]) * _BYTE_POWERS[1][s] + (e - s).astype("u8")
        at = to
    return _mixed(hashes, _M2)


def _run_hashes(words: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
    """A hash of each run of ``length`` words, by where it starts."""
    power, inverse = _powers(base, len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * power[:-1], dtype="u8")])
    count = max(len(words) - length + 1, 0)
    return _mixed((sums[length:] - sums[:-length])[:count] * inverse[:count], base) if count else np.zeros(0, "u8")


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by where they start."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - (width - span)], low[width - span :])


def _spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a text with one separator after each word, and where its words start and end."""
    letters = np.frombuffer(text, "u1")
    ends = np.flatnonzero((letters == 32) | (letters == 10))
    return letters, np.concatenate([[0], ends[:-1] + 1]), ends


def _packed(texts: list[bytes], window: int) -> Iterator[tuple[int, bytes, int, int]]:
    """``minimiser, string, text, word``: the strings of consecutive windows, and where each starts."""
    split = [t.split() for t in texts]
    used = [i for i, words in enumerate(split) if len(words) >= window]
    if not used:
        return
    joined = b"".join(b" ".join(split[i]) + b"\n" for i in used)
    letters, starts, ends = _spans(joined)
    counts = np.array([len(split[i]) for i in used])
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    hashes = _word_hashes(letters, starts, ends)
    run = min(RUN, window)
    lowest = _lowest(_run_hashes(hashes, run, _M1), window - run + 1)
    owner = np.repeat(np.arange(len(used)), counts)[: len(lowest)]
    inside = np.flatnonzero(np.arange(len(lowest)) + window <= (first + counts)[owner])
    new = np.ones(len(inside), bool)
    new[1:] = (lowest[inside[1:]] != lowest[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
    heads = np.flatnonzero(new)
    begin, last = inside[heads], inside[np.append(heads[1:], len(inside)) - 1]
    rows = zip(lowest[begin].tolist(), starts[begin].tolist(), ends[last + window - 1].tolist(),
               owner[begin].tolist(), (begin - first[owner[begin]]).tolist(), strict=True)
    for key, a, b, text, word in rows:
        yield key, joined[a:b], used[text], word


def _repeated(strings: list[bytes], copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``string, from, to``: word ranges covered by windows that occur more than once.

    Two independent 64-bit hashes of its words stand for a window.
    """
    letters, starts, ends = _spans(b"\n".join(strings) + b"\n")
    owner = np.searchsorted(np.flatnonzero(letters == 10), starts)
    counts = np.bincount(owner, minlength=len(strings))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    hashes = _word_hashes(letters, starts, ends)
    one, two = _run_hashes(hashes, window, _M1), _run_hashes(_mixed(hashes, _M1), window, _M2)
    inside = np.flatnonzero(np.arange(len(one)) + window <= (first + counts)[owner[: len(one)]])
    order = inside[np.argsort(one[inside], kind="stable")]
    equal = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    found = np.zeros(len(one) + 1, bool)
    found[order[1:][equal]] = found[order[:-1][equal]] = True
    found[inside[copies[owner[inside]] > 1]] = True
    at = np.flatnonzero(found)
    if not len(at):
        return at, at, at
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])
    heads = np.flatnonzero(new)
    begin, last = at[heads], at[np.append(heads[1:], len(at)) - 1]
    return owner[begin], begin - first[owner[begin]], last + window - first[owner[begin]]


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``doc, hash, ranges``: for each row of ``doc, hash, text`` with repeated windows, the words they cover."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            ids = np.stack([part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            sent: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
            for key, string, text, word in _packed(texts, window):
                sent.setdefault(key % buckets, {}).setdefault(string, []).append((text, word))
            rows, known = [], []
            for bucket, strings in sent.items():
                text, word = np.array([MANY if len(at) > 1 else at[0] for at in strings.values()], "i8").T
                places = np.stack([np.arange(len(strings)), *ids[:, text], word]).astype("i8")
                rows.append((bucket, squeeze(b"\n".join(strings)), squeeze(places.tobytes())))
                known += [(text, word, word + s.count(b" ") + 1) for s, at in strings.items() if len(at) > 1 for text, word in at]
            if known:
                text, begin, end = np.array(known, "i8").T
                rows.append((buckets + int(ids[1, text[0]]) % buckets, b"", squeeze(np.stack([*ids[:, text], begin, end]).astype("i8").tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["bucket", "strings", "places"])

    def count(table: pa.Table) -> pa.Table:
        loose = zstandard.ZstdDecompressor().decompress
        if table.column("bucket")[0].as_py() >= buckets:  # places that the senders judged
            found = np.concatenate([np.frombuffer(loose(at), "i8").reshape(4, -1) for at in table.column("places").to_pylist()], axis=1)
            return pa.table(dict(zip(("doc", "hash", "a", "b"), found, strict=True)))
        numbers: dict[bytes, int] = {}
        places = []
        for strings, at in zip(table.column("strings").to_pylist(), table.column("places").to_pylist(), strict=True):
            own = np.array([numbers.setdefault(s, len(numbers)) for s in loose(strings).split(b"\n")])
            at = np.frombuffer(loose(at), "i8").reshape(4, -1).copy()
            at[0] = own[at[0]]
            places.append(at)
        at = np.concatenate(places, axis=1)
        string, begin, end = _repeated(list(numbers), np.bincount(at[0], np.where(at[3] < 0, 2, 1)), window)
        at = at[:, at[3] >= 0]
        at = at[:, np.argsort(at[0], kind="stable")]
        copies = np.bincount(at[0], minlength=len(numbers))
        # Every range of a string holds at each place of the string.
        times = copies[string]
        row = np.repeat(np.arange(len(string)), times)
        place = (np.cumsum(copies) - copies)[string][row] + np.arange(len(row)) - (np.cumsum(times) - times)[row]
        _, doc, digest, word = at[:, place]
        return pa.table({"doc": doc, "hash": digest, "a": word + begin[row], "b": word + end[row]})

    sent = docs.select("doc", "hash", "text").mapInArrow(pack, "bucket bigint, strings binary, places binary")
    ranges = sent.groupBy("bucket").applyInArrow(count, "doc bigint, hash bigint, a bigint, b bigint")
    return ranges.groupBy("doc", "hash").agg(F.collect_set(F.struct("a", "b")).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    A word goes if a window of ``window`` words over it occurs anywhere else, in the same document
    too.  ``kept`` is what stays, joined by single spaces.  A NULL text has no words; shorter texts
    than a window stay whole.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("hash"), "text")
    ranges = stored(repeated_ranges(rows, window), "ranges").hint("shuffle_hash")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            found = []
            for text, covered in zip(texts, part.column(2).to_pylist(), strict=True):
                words = text.split()
                gone = np.zeros(len(words), bool)
                for r in covered or ():
                    gone[r["a"] : r["b"]] = True
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if covered else words
                found.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*found, strict=True))],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(ranges, ["doc", "hash"], "left").select("doc_id", "text", "ranges").mapInArrow(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 35-word windows that occur more than once."""
    left = remove_repeats(read_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
