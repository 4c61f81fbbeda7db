"""Benchmark items inside documents, found by exact pieces and verified by edit distance.

An item with an error budget of ``k`` edits is cut into ``k + 1`` pieces.  Wherever a document holds
the item with at most ``k`` edits, at least one piece is there unchanged, so an automaton over all
pieces finds every place worth looking at.  Myers' bit-parallel algorithm then gives the exact edit
distance of the item to the best passage there.

A short item of several words is searched for without edits and between word borders.  A single
short word is in too many texts to prove a leak, and counts only where it is the whole document.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.sources import read_table

# Characters of benchmark text that one pass over the documents searches for; more take more passes.
PASS_CHARACTERS = 16_000_000
# An item with fewer characters must be there unchanged and as whole words.
SHORTEST = 32
# Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str) -> str:
    """Lower-cased text with each run of white space as one space, so that layout doesn't hide a copy."""
    return " ".join(text.lower().split())


def several_words(text: str) -> bool:
    """Whether a text has two words or more."""
    return len(re.findall(r"\w+", UNSPACED.sub(" ", text))) + len(UNSPACED.findall(text)) // 2 > 1


def between_borders(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` cuts no word at either end."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() and not UNSPACED.search(text[at - 1 : at + 1])
                   for at in (start, end))


class Item:
    """One benchmark text with its edit budget and what the distance needs of its letters."""

    def __init__(self, text: str, errors: float):
        self.text, self.budget = text, int(len(text) * errors)
        self.places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(text):
            self.places[letter] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Where each piece starts, and the piece."""
        cuts = [len(self.text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        for a, b in zip(cuts, cuts[1:]):
            yield a, self.text[a:b]

    def distance(self, passage: str) -> int:
        """Least number of edits between the item and any part of ``passage``.

        Bit ``i`` of ``up`` (``down``) says that the distance of the item's first ``i + 1`` letters is
        one more (one less) than that of its first ``i``; each letter read updates all of them.
        """
        n = len(self.text)
        every, last = (1 << n) - 1, 1 << n - 1
        up, down, now = every, 0, n
        least, places = n, self.places
        for letter in passage:
            same = places.get(letter, 0)
            across = (((same & up) + up) ^ up) | same
            more, less = down | (every & ~(across | up)), up & across
            if more & last:
                now += 1
            elif less & last:
                now -= 1
                least = min(least, now)
            same |= down
            more, less = more << 1 & every, less << 1 & every
            up, down = less | (every & ~(same | more)), more & same
        return least


class Searcher:
    """All items of one pass, ready to search texts for them."""

    def __init__(self, items: list[tuple[int, str]], errors: float):
        ids: dict[str, list[int]] = defaultdict(list)
        for item_id, text in items:
            ids[plain(text)].append(item_id)
        ids.pop("", None)
        self.words = {t: own for t, own in ids.items() if len(t) < SHORTEST and not several_words(t)}
        self.items = [(own, Item(t, errors if len(t) >= SHORTEST else 0)) for t, own in ids.items() if t not in self.words]
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, item) in enumerate(self.items):
            for start, piece in item.pieces():
                found[piece].append((k, start + len(piece) - 1))
        self.pieces = ahocorasick.Automaton()
        for piece, at in found.items():
            self.pieces.add_word(piece, at)
        self.pieces.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Each item id that the text holds within its budget, with the distance."""
        text = plain(text)
        for item_id in self.words.get(text, ()):
            yield item_id, 0
        if not self.items:
            return
        starts: dict[int, set[int]] = defaultdict(set)
        for end, found in self.pieces.iter(text):
            for k, offset in found:
                length = len(self.items[k][1].text)
                if length >= SHORTEST or between_borders(text, end + 1 - length, end + 1):
                    starts[k].add(end - offset)
        for k, at in starts.items():
            own, item = self.items[k]
            least = min((item.distance(text[a:b]) for a, b in _spans(sorted(at), len(item.text), item.budget)), default=len(item.text))
            if least <= item.budget:
                yield from ((item_id, least) for item_id in own)


def _spans(starts: list[int], length: int, slack: int) -> Iterator[tuple[int, int]]:
    """Passages around the places where an item may start, joined where they overlap."""
    a = b = None
    for start in starts:
        if b is not None and start - slack <= b:
            b = start + length + slack
            continue
        if b is not None:
            yield max(a, 0), b
        a, b = start - slack, start + length + slack
    if b is not None:
        yield max(a, 0), b


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.07) -> DataFrame:
    """``doc_id, item_id, distance`` for each benchmark item that a document holds.

    ``distance`` is the edit distance to the closest passage and at most ``errors`` of the item's
    length; case and white space don't count.  Items under 32 characters must be there unchanged and
    as whole words; those of a single word are too common to prove a leak and are reported only where
    they are the whole document.  Several items with one text are all reported.  NULL or empty
    texts, on either side, hold nothing.  Every pass over the documents searches for a
    bounded amount of benchmark text, so a benchmark of any size fits.
    """
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(characters / PASS_CHARACTERS))
    part = F.pmod(F.xxhash64("text"), F.lit(passes))

    def one_pass(k: int) -> DataFrame:
        rows = [(r.item_id, r.text) for r in items.filter(part == k).collect()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(rows, errors)
            for batch in batches:
                found = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                         if text.is_valid for hit in searcher.search(text.as_py())]
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "distance"])

        return docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, distance bigint")

    return reduce(DataFrame.unionByName, [one_pass(k) for k in range(passes)])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds with at most 7 in 100 of its letters edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
