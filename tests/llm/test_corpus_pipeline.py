"""Each stage's decisions take effect, on stored documents with odd rows added."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skymetrics.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_and_run(spark, base):
    documents = read_table(spark, base, "documents")
    item = read_table(spark, base, "benchmark").first()["text"]
    plain = documents.where("length(text) > 900 AND lang = 'en'").orderBy("doc_id").limit(40).collect()
    text = next(r["text"] for r in plain if len(set(r["text"].split())) > 100)
    odd = [(9001, None, "en", "x", 0), (9002, "", None, None, None), (9003, "1234 " * 50, "en", "x", 0),
           (9004, "say it again " * 50, "en", "x", 0), (9005, text + " more", "en", "x", 0), (9006, text + " more", "en", "x", 0),
           (9007, text[::-1] + "\n" + item, "en", "x", 0), (9008, text.upper(), "en", "x", 0), (9008, text.upper(), "en", "x", 0)]
    docs = documents.union(spark.createDataFrame(odd, documents.schema)).checkpoint()
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == documents.columns and docs.dtypes == documents.dtypes, name
        ids.append([r["doc_id"] for r in docs.select("doc_id").collect()])
    known, good, single, clean = ids
    assert not {9001, 9002, 9003} & set(known) and 9004 in known
    assert 9004 not in good and {9005, 9006, 9007, 9008} <= set(good)
    assert not {9005, 9006, 9008} & set(single) and 9007 in single and len(single) == len(set(single))
    assert 9007 not in clean and 0.7 * len(single) < len(clean)
    assert corpus_pipeline.encoded(spark, docs, base).count() == len(clean)


def test_null_and_repeated_ids(spark, base, out_dir):
    documents = read_table(spark, base, "documents")
    item = read_table(spark, base, "benchmark").first()["text"]
    texts = [r["text"] for r in documents.where("length(text) > 900 AND lang = 'en'").orderBy("doc_id").limit(40).collect()]
    texts = [t for t in dict.fromkeys(texts) if item not in t][:4]
    rows = [(i, t, "en", "x", 0) for i, t in zip((None, None, 1, 1), texts, strict=True)]
    rows += [(i, t, "en", "x", 0) for i in (None, 1) for t in ("", texts[0][::-1] + "\n" + item)]
    spark.createDataFrame(rows, documents.schema).repartition(3).write.parquet(f"{out_dir}/docs")
    for docs in (spark.read.parquet(f"{out_dir}/docs"), spark.createDataFrame(rows, documents.schema)):
        clean = corpus_pipeline.no_benchmark_items(spark, docs, base)
        assert sorted(r["text"] for r in clean.collect()) == sorted(["", "", *texts])
        single = corpus_pipeline.one_of_each_group(spark, docs, base)
        assert set(texts) <= {r["text"] for r in single.collect()}
        assert [r["doc_id"] for r in single.collect() if item in r["text"]] == [1]
    labelled = documents.union(spark.createDataFrame(rows, documents.schema))
    known = [(r["doc_id"], r["text"]) for r in corpus_pipeline.known_language(spark, labelled, base).collect()]
    assert {(r[0], r[1]) for r in rows[:4]} <= set(known) and (None, "") not in known


def test_run_and_empty_documents(spark, base):
    out = corpus_pipeline.run(spark, base)
    assert 0 < out.count() < read_table(spark, base, "documents").count()
    assert out.where(F.length("ids_sha256") == 64).count() == out.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read_table(spark, base, "documents").limit(0), base).collect() == []
