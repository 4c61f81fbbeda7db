import numpy as np
from pyspark.sql import functions as F

from honeytrail.llm.gated_network import GatedTagger
from honeytrail.llm.language import UNKNOWN, document_languages, identify_language, train_language_model


def test_backpropagated_slopes_match_measured_ones():
    rng = np.random.default_rng(1)
    model = GatedTagger(["a", "b", "c"], width=4)
    model.weights = {k: v.astype("f8") for k, v in model.weights.items()}
    x, y = rng.integers(60, 70, (5, 6)).astype("u1"), rng.integers(0, 3, 6)
    slopes = model.gradients(x, y)[1]
    for name, weight in model.weights.items():
        for at in np.argwhere(np.abs(slopes[name]) > 1e-4)[:5]:
            losses = []
            for step in (1e-3, -1e-3):
                weight[tuple(at)] += step
                losses.append(model.gradients(x, y)[0])
                weight[tuple(at)] -= step
            assert np.isclose((losses[0] - losses[1]) / 2e-3, slopes[name][tuple(at)], rtol=0.05, atol=2e-4), name


def test_held_out_documents_are_named_right(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    named = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = named.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held[1] > 100 and held[0] > 0.98


def test_odd_documents(spark, make_docs, odd_docs):
    taught = make_docs([(i, text, lang) for i in range(30) for text, lang in (("lorem ipsum dolor sit amet", "la"), ("ein kleines Haus am großen Fluß", "de"))]
                       + [(90, None, "la"), (91, "kein Wort", None), (92, "", "de")])
    model = train_language_model(taught)
    named = identify_language(odd_docs, model)
    assert sorted(named.columns) == sorted(odd_docs.columns)  # lang_pred and score are replaced
    found = {r.doc_id: r for r in named.collect()}
    assert len(found) == odd_docs.count()
    assert all(found[i].lang_pred == UNKNOWN and found[i].score == 0 for i in (1, 2, 3, 6, 7))
    assert found[8].lang_pred == "la" and 0.5 < found[8].score <= 1
    assert found[4].lang_pred == found[5].lang_pred != UNKNOWN


def test_nothing_to_learn_from(make_docs):
    assert train_language_model(make_docs([])) is None
    assert train_language_model(make_docs([(1, "text"), (2, None, "en"), (3, "", "en")])) is None
    assert identify_language(make_docs([(1, "text")]), None).first().lang_pred == UNKNOWN
    assert identify_language(make_docs([]), None).count() == 0


def test_every_language_can_be_named(make_docs):
    """110 made-up languages of one letter each."""
    texts = [(i, f"{chr(0x4E00 + i) * 3} " * 20, f"l{i:03}") for i in range(110)]
    assert sorted(train_language_model(make_docs(texts)).labels) == [lang for *_, lang in texts]


def test_scripts_without_spaces_teach_all_of_their_text(make_docs):
    """Made-up texts of one word each, which differ after the first 48 bytes only."""
    texts = [(i, "a" * 48 + letter * 200, lang) for i in range(20) for letter, lang in (("ж", "one"), ("q", "two"))]
    found = identify_language(make_docs([(1, "жжж" * 40), (2, "qqq" * 40), (3, "12 ² ½ Ⅷ")]), train_language_model(make_docs(texts))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "one", 2: "two", 3: UNKNOWN}
