import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from honeytrail.llm.tokens import Encoder, read_tokens, token_index, write_tokens


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_give_the_ids_of_whole_texts(definition):
    rng = random.Random(12)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", " ", "​", "\x85", "\x1c", "\x0b", "it's", "'ll", "We're", "ß", "é", "é", "😀", "12",
             "3.5", "...", "<|endoftext|>", "日本語", "word", "Word", "\x00", "�", "_", "$", "a"]
    texts = ["", " ", "  x", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000))]
    tokenizer, encoder = Tokenizer.from_str(definition), Encoder(definition)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time from remembered pieces
        assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)] == expected


def test_round_trip_and_index(spark, odd_docs, definition, tmp_path):
    docs = odd_docs.unionByName(odd_docs.filter("doc_id = 4")).repartition(3)
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("text", F.lit("no id")))
    write_tokens(docs, str(tmp_path / "ids"), definition, end_id=2)
    tokenizer = Tokenizer.from_str(definition)
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    written = {(-1 if r.doc_id is None else r.doc_id): r.ids for r in read_tokens(spark, str(tmp_path / "ids")).collect()}
    assert all(written[i][-1] == 2 and tokenizer.decode(written[i][:-1], skip_special_tokens=False) == text for i, text in rows)
    start = 0
    for (doc_id, _), row in zip(rows, token_index(spark, str(tmp_path / "ids")).orderBy("start").collect(), strict=True):
        ids = np.array(written[doc_id], "<u4")
        assert tuple(row) == (None if doc_id < 0 else doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_is_found_by_its_id(spark, make_docs, definition, tmp_path):
    write_tokens(make_docs([(i, f"text {i}") for i in range(3000)]), str(tmp_path / "ids"), definition)
    one = read_tokens(spark, str(tmp_path / "ids")).filter("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in one._jdf.queryExecution().executedPlan().toString()
    assert Tokenizer.from_str(definition).decode(one.first().ids[:-1]) == "text 1234"


def test_no_documents(spark, make_docs, definition, tmp_path):
    write_tokens(make_docs([]), str(tmp_path / "ids"), definition)
    assert token_index(spark, str(tmp_path / "ids")).count() == 0
