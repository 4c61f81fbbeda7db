import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``doc_id, text`` pairs or longer tuples; what is left out is NULL."""

    def make(rows):
        return spark.createDataFrame([(*row, *[None] * (5 - len(row))) for row in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Documents made up for the tests: NULLs, empty, blank and very long texts, ties and clashing columns."""
    rows = [
        (1, None), (2, ""), (3, " \t\n "), (4, "word"), (5, "word"), (6, None, None, "web"), (7, "12 345 ..."),
        (8, "lorem ipsum dolor sit amet " * 20_000, "la", "web"), (9, "z" * 300_000, None, None), (10, "naïve café 😀 \x0b x", "fr", "web"),
    ]
    docs = make_docs(rows)
    clashing = ["size", "fp", "node", "item", "shard", "copies", "target", "score", "lang_pred", "ids", "bucket", "part", "n_values"]
    return docs.select("*", *[F.lit("own").alias(name) for name in clashing])
