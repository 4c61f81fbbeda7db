"""Language identification with a byte-level recurrent network.

The network reads each word (a run between white space) as one byte sequence and labels every
position of it.  A document's probability for a language is the mean over all positions of its
whole text.  Equal words have equal labels, so a task runs each distinct word once and weighs it by
its occurrences.  Words over ``LONGEST`` bytes are read in pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeytrail.llm.gated_network import GatedTagger
from honeytrail.llm.texts import utf8_slices
from honeytrail.sources import read_table

UNKNOWN = "und"
LONGEST = 48
SLICE_BYTES = 4 << 20
CACHED_WORDS = 400_000


def train_language_model(labelled: DataFrame, documents: int = 300, characters: int = 2000) -> GatedTagger | None:
    """Fit the network to a bounded sample of ``doc_id, text, lang`` rows.

    Of each language it takes about ``documents`` documents, chosen by a hash of their id, and of each a
    run of at most ``characters`` characters that starts at a hashed place.  Rows with a NULL text or language teach nothing; without any other
    the result is None.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    shares = F.create_map(*chain.from_iterable((F.lit(r.lang), F.lit(1.2 * documents / r["count"])) for r in counts))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - characters)) + 1
    rows = (
        known.withColumn("chance", chance).filter(F.col("chance") < F.try_element_at(shares, F.col("lang")))
        .select("lang", "chance", F.substring(F.col("text"), start.cast("int"), F.lit(characters)).alias("text"))
        .collect()
    )
    names = sorted(r.lang for r in counts)
    words, labels = [], []
    for k, name in enumerate(names):
        own = sorted((r.chance, r.text) for r in rows if r.lang == name)[:documents]
        found = [w[k : k + LONGEST] for _, text in own for w in text.encode().split() for k in range(0, len(w), LONGEST)]
        words += found
        labels += [k] * len(found)
    if not words:
        return None
    model = GatedTagger(names)
    model.train(words, np.array(labels))
    return model


class _WordLabels:
    """Sums of label probabilities over the positions of words, kept for the words seen so far."""

    def __init__(self, model: GatedTagger):
        self.model, self.codes = model, {}
        self.sums = np.zeros((0, len(model.labels)), "f4")

    def _label(self, words: list[bytes]) -> np.ndarray:
        sums = np.zeros((len(words), len(self.model.labels)), "f4")
        pieces = [(i, w[k : k + LONGEST]) for i, w in enumerate(words) for k in range(0, len(w), LONGEST)]
        lengths = np.array([len(p) for _, p in pieces])
        order = np.argsort(lengths, kind="stable")
        for n, at in zip(*_runs(lengths[order]), strict=True):
            for part in np.array_split(order[at], -(-len(range(at.start, at.stop)) // 2048)):
                x = np.frombuffer(b"".join(pieces[i][1] for i in part), "u1").reshape(len(part), n).T
                np.add.at(sums, [pieces[i][0] for i in part], self.model.label(x).sum(axis=0).T)
        return sums

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the sum over its positions, and the number of positions."""
        if len(self.codes) > CACHED_WORDS:
            self.__init__(self.model)
        known, codes = len(self.codes), self.codes
        parts = [t.split() for t in texts]
        ids = np.fromiter((codes.setdefault(w, len(codes)) for words in parts for w in words), "i8")
        if len(codes) > known:
            self.sums = np.concatenate([self.sums, self._label(list(codes)[known:])])
        ends = np.cumsum([len(words) for words in parts])
        total = np.zeros((len(texts), self.sums.shape[1]))
        for k in range(total.shape[1]):
            upto = np.concatenate([[0.0], np.cumsum(self.sums[ids, k], dtype="f8")])
            total[:, k] = upto[ends] - upto[np.concatenate([[0], ends[:-1]])]
        return total, np.maximum(total.sum(axis=1), 1e-9)


def _runs(values: np.ndarray) -> tuple[list[int], list[slice]]:
    """Distinct values of a sorted array, and where each lies."""
    distinct, starts = np.unique(values, return_index=True)
    return distinct.tolist(), [slice(a, b) for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]


def identify_language(docs: DataFrame, model: GatedTagger | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, the language's mean probability.

    A text that is NULL or has no letter gets ``und`` and 0, as does every text if there is no
    model.  Input columns named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model and _WordLabels(model)
        for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
            named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            read = [i for i, t in enumerate(texts) if words and any(map(str.isalpha, t.decode()))]
            if read:
                sums, positions = words.of([texts[i] for i in read])
                best = sums.argmax(axis=1)
                scores[read] = np.clip(sums[np.arange(len(read)), best] / positions, 0, 1)
                for i, k in zip(read, best, strict=True):
                    named[i] = model.labels[k]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(named, pa.string()), pa.array(scores)], names=schema.names)

    return docs.mapInArrow(label, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    named = identify_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
