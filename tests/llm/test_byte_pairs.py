import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from honeytrail.llm.byte_pairs import decode_ids, document_round_trip, encode_texts, ranked_tokenizer, token_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def definition(ranks):
    return ranked_tokenizer(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    with open(ranks, "rb") as file:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def mixed_texts(n: int) -> list[str]:
    rng = random.Random(5)
    parts = ["a", "aa", "ab", "na", "ana", "-", "==", "é", "é", "ß", "日本", "😀", "👩‍👩‍👧", "00", "1", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c",
             "\x85", "'s", "'ll", "Word", "_", "<|endoftext|>", "\x00", "�"]
    return ["", " ", *("".join(rng.choices(rng.sample(parts, 6), k=rng.randint(1, 60))) for _ in range(n))]


def test_ids_of_ranks_and_way_back(make_docs, definition, plain):
    texts = mixed_texts(3000)
    encoded = encode_texts(make_docs(enumerate(texts)), definition)
    for row in decode_ids(encoded, definition).collect():
        assert row.ids == plain.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id].encode()


def test_starts_are_the_characters_that_tokens_begin_in(make_docs, definition):
    texts = mixed_texts(500)
    known = token_bytes(definition)
    for row in encode_texts(make_docs(enumerate(texts)), definition).collect():
        at, expected = 0, []
        for i in row.ids:
            whole = texts[row.doc_id].encode()[: at + 1]
            expected.append(len(whole.decode(errors="ignore")) if whole[-1] >= 0xC0 else len(whole.decode(errors="replace")) - 1)
            at += len(known[i])
        assert row.starts == expected


def test_ids_that_cut_a_character(spark, definition, plain):
    ids = plain.encode_ordinary("👩‍👩‍👧")
    parts = spark.createDataFrame([(i, [token]) for i, token in enumerate(ids)] + [(99, None), (100, [])], "doc_id bigint, ids array<int>")
    found = {r.doc_id: r.decoded for r in decode_ids(parts, definition).collect()}
    assert len(ids) > 5 and b"".join(found[i] for i in range(len(ids))).decode() == "👩‍👩‍👧"
    assert found[99] == found[100] == b""


def test_added_tokens_of_other_vocabularies():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "naïve 😀 <|endoftext|> text"
    assert b"".join(token_bytes(definition)[i] for i in Tokenizer.from_str(definition).encode(text).ids).decode() == text


def test_digests_of_odd_documents(spark, odd_docs, make_docs, plain, tmp_path):
    odd_docs.unionByName(odd_docs.filter("doc_id < 5")).write.parquet(str(tmp_path / "odd" / "documents.parquet"))
    found = document_round_trip(spark, str(tmp_path / "odd")).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.select("doc_id", "text").collect()}
    assert len(found) == len(texts) + 4
    for row in found:
        ids = plain.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    make_docs([]).select("*", F.lit(1).alias("ids")).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_round_trip(spark, str(tmp_path / "none")).count() == 0
