"""Byte-level BPE: the token ids of texts, the characters that each token covers, and the way back.

A byte-level vocabulary writes every byte as one printable character, so its tokens may begin or end
inside a character of the text.  Lengths of tokens are therefore kept in bytes; positions in
characters follow from the text's bytes, and decoding joins all bytes before it reads characters.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from honeytrail.llm.texts import utf8_slices
from honeytrail.llm.tokens import worker_encoder
from honeytrail.sources import read_table

SLICE_BYTES = 2 << 20
# Rows that are decoded at once.
DECODED = 500


def byte_characters() -> list[str]:
    """The character that stands for each byte: its own if that is printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def ranked_tokenizer(path: str) -> str:
    """A tokenizer's JSON text from a file of base64 tokens with their ranks.

    Ranks name no merges: any two neighbours may join if the whole has a rank, the least rank first.
    So every way to cut a token into two others becomes a merge, in order of the token's rank.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    shown = byte_characters()
    written = {token: "".join(shown[byte] for byte in token) for token in ranks}
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({written[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id; an added token's are those of its own text."""
    tokenizer = Tokenizer.from_str(definition)
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    found = {i: bytes(map(byte_of.__getitem__, token)) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    found |= {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
    return [found.get(i, b"") for i in range(max(found, default=-1) + 1)]


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, starts`` of batches of ``doc_id, text``."""
    lengths = np.array([len(token) for token in token_bytes(definition)])
    for part, texts in utf8_slices(batches, "text", SLICE_BYTES):
        found = worker_encoder(definition).encode([t.decode() for t in texts])
        ids = np.frombuffer(b"".join(found), "<i4")
        ends = np.cumsum([0, *(len(own) // 4 for own in found)])
        # How many characters of the whole slice begin before each byte.
        begins = (np.frombuffer(b"".join(texts), "u1") & 0xC0) != 0x80
        characters = np.concatenate([[0], np.cumsum(begins)])
        spans = lengths[ids]
        first = characters[np.cumsum([0, *map(len, texts)])[:-1]]
        starts = characters[np.cumsum(spans) - spans + 1] - 1 - np.repeat(first, np.diff(ends))
        offsets = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [part.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(v.astype("i4"))) for v in (ids, starts))], names=["doc_id", "ids", "starts"])


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, decoded`` of batches that begin with ``doc_id, ids``."""
    known = token_bytes(definition)
    lengths = np.array([len(token) for token in known])
    letters, begins = np.frombuffer(b"".join(known), "u1"), np.cumsum(lengths) - lengths
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED):
            part = batch.slice(at, DECODED)
            found = []
            for ids in part.column(1):
                own = np.zeros(0, "i4") if ids.values is None else ids.values.to_numpy()
                spans = lengths[own]
                # Every byte's place in the vocabulary: where its token begins there, and how far it is into the token.
                places = np.arange(spans.sum()) + np.repeat(begins[own] - (np.cumsum(spans) - spans), spans)
                found.append(letters[places].tobytes())
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.binary())], names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, starts`` for every row of ``docs`` (``doc_id, text``).

    ``starts`` holds the index of the character in which each token begins.  Tokens that share a
    character have the same start.  A NULL or empty text has no ids.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, definition), "doc_id bigint, ids array<int>, starts array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids of each row stand for (NULL ids: none).

    The ids of a whole text give its UTF-8 bytes.  Ids cut out of it may begin or end inside a
    character, so what reads them as text must expect that.
    """
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, definition), "doc_id bigint, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """The rows of :func:`decode_ids` for the ids of :func:`encode_texts`, made by one worker in one pass."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, definition), definition), "doc_id bigint, ids array<int>, decoded binary")


def document_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: the number of ids, and digests of ids and bytes.

    ``ranks`` is a file of ranked tokens, by default ``byte_bpe_multi_50k.tiktoken`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    definition = ranked_tokenizer(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = round_trip(read_table(spark, folder, "documents"), definition)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
