"""Accuracy on documents outside the sample, and the weight of each kind of evidence."""

import os

import pytest
from pyspark.sql import functions as F

from skymetrics.llm import language_id
from skymetrics.sources.tables import read_table

ROWS = "id long, text string, declared string, suggested string, host string"


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(documents):
    return language_id.fit_text_model(documents.where("doc_id % 2 = 0"), rows=300)


def test_held_out_accuracy_without_hints(documents, model):
    held_out = documents.where("doc_id % 2 = 1 AND length(text) > 100").withColumns({"truth": F.col("lang"), "lang": F.lit(None).cast("string")})
    found = language_id.identify_documents(held_out, model).join(held_out.select("doc_id", "truth"), "doc_id")
    right, total = found.agg(F.sum((F.col("language") == F.col("truth")).cast("int")), F.count("*")).first()
    assert total > 400 and right >= 0.98 * total
    assert found.where("kept").count() >= 0.99 * total


def test_evidence(spark, model, documents):
    german = documents.where("lang = 'de' AND doc_id % 2 = 1 AND length(text) > 500").first()["text"]
    many = [(100 + i, german, None, None, "www.seite.example") for i in range(60)]
    rows = [(1, german, "en", None, None),       # a long text outweighs its markup
            (2, "Zxq.", "de", None, None), (3, "Zxq.", "en", None, None),   # a few letters don't
            (4, "Zxq.", None, None, "www.seite.example"), (5, "Zxq.", "es", "es", None),
            (6, None, "en", None, None), (7, "", "en", None, "x"), (8, "12345 ### 6", "en", None, None),
            (9, german * 300, None, None, "x"), (9, german * 300, None, None, "x")]
    found = language_id.identify(spark.createDataFrame(rows + many, ROWS), model)
    out = {r["id"]: r for r in found.collect()}
    assert found.count() == len(rows) + len(many)
    assert [out[i]["language"] for i in range(1, 10)] == ["de", "de", "en", "de", "es", None, None, None, "de"]
    assert out[1]["kept"] and out[9]["kept"] and not any(out[i]["kept"] for i in (6, 7, 8))
    assert language_id.identify(spark.createDataFrame([], ROWS), model).collect() == []


def test_rare_and_unknown_languages(spark, documents):
    # words made up for the test
    rare = [(100_000 + i, f"ŵyddgrug llanfair pwllgwyn {i} gogerych wyrndrob wllllanty siliogogo goch", "cy", "x", 0) for i in range(2)]
    model = language_id.fit_text_model(documents.union(spark.createDataFrame(rare, documents.schema)), rows=100)
    assert "cy" in model.languages and len(model.languages) == documents.select("lang").where("lang IS NOT NULL").distinct().count() + 1
    rows = [(1, "llanfair pwllgwyn gogerych goch siliogogo", None, None, None), (2, "Съешь же ещё этих мягких французских булок", None, None, None)]
    out = {r["id"]: r for r in language_id.identify(spark.createDataFrame(rows, ROWS), model).collect()}
    assert out[1]["language"] == "cy" and out[1]["kept"] and not out[2]["kept"]


def test_label_variants_are_one_language(spark, documents):
    variant = F.when(F.col("lang") == "en", F.element_at(F.array(*map(F.lit, ("en", "EN", "en-US", "en_gb "))), (F.col("doc_id") % 4 + 1).cast("int")))
    mixed = documents.withColumn("lang", F.coalesce(variant, F.col("lang")))
    plain, found = (language_id.identify_documents(d).select("doc_id", "language", "kept") for d in (documents, mixed))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in plain.collect()}


def test_pages(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = language_id.page_languages(spark, base)
    assert found.count() == read_table(spark, base, "pages").count() and found.where("kept").count() > 0


def test_unlabelled_and_empty_tables(spark, documents):
    unlabelled = documents.limit(3).withColumn("lang", F.lit(None).cast("string"))
    assert [r["kept"] for r in language_id.identify_documents(unlabelled).collect()] == [False] * 3
    assert language_id.identify_documents(documents.limit(0)).collect() == []


def test_hints_from_pages(spark):
    rows = [('<!DOCTYPE html><html class="a" lang="de-AT">', "http://a.example.org/en/1"), ("<html>", "https://x.co.uk"),
            ("<p lang=fr>", "http://a.fr:80/de-x"), (None, None), ("", "nowhere")]
    pages = spark.createDataFrame(rows, "html string, url string")
    got = pages.select(language_id.declared_language(F.col("html")), language_id.address_language(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [("de", "en"), (None, "en"), (None, "fr"), (None, None), (None, None)]
