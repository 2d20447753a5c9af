"""Stages of the corpus pipeline on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlake.llm.decontaminate import find_passages
from tests.llm.texts import documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    items = [("q1", " ".join(f"p{k}" for k in range(10)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 4 and 1, 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def ids(frame):
    return sorted((row.doc_id for row in frame.collect()), key=str)


def test_no_passage_is_left_around_a_cut(spark, folder):
    p = [f"p{k}" for k in range(10)]
    nested = " ".join(["before", *p[:5], *p, *p[5:], "after"])
    rows = [(1, nested), (2, " ".join(p)), (None, "clean text"), (4, None), (5, ""), (5, "")]
    docs = documents(spark, rows)
    cut = corpus_pipeline.decontamination(spark, docs, folder)
    assert cut.columns == docs.columns and ids(cut) == ids(docs)
    texts = {row.doc_id: row for row in cut.collect()}
    assert texts[1].text.split() == ["before", "after"] and texts[1].n_chars == len(texts[1].text)
    assert texts[None].text == "clean text" and texts[4].text is None and not texts[2].text.strip()
    again = find_passages(cut, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert again.where("size(passages.spans) > 0").count() == 0
    assert corpus_pipeline.decontamination(spark, docs.drop("n_chars"), folder).columns == docs.drop("n_chars").columns


def test_one_row_of_each_group_stays_with_or_without_an_id(spark, folder):
    base = [f"w{k}" for k in range(80)]
    rows = [(3, " ".join(base)), (3, " ".join(base)), (2, " ".join(base[:-1])), (None, "a text of its own without id"), (None, "another text of its own without id")]
    kept = corpus_pipeline.near_duplicates(spark, documents(spark, rows), folder)
    assert kept.columns == documents(spark, []).columns and kept.count() == 3 and ids(kept)[1:] == [None, None]


def test_rejecting_stages_keep_clean_documents_without_an_id(spark, folder):
    r = random.Random(6)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 9))) for _ in range(600)]

    def text(vocabulary):
        return " ".join(r.choice(vocabulary) for _ in range(120))
    rows = [(k, text(words if k % 4 else [f"{w}zz" for w in words])) for k in range(200)] + [(None, text(words)), (None, None), (7, "too short")]
    docs = documents(spark, rows)
    ruled = corpus_pipeline.quality_rules(spark, docs.where("doc_id % 4 != 0 or doc_id is null"), folder)
    assert ids(ruled).count(None) == 1 and ruled.count() >= 140 and ruled.where("text = 'too short'").count() == 0
    chosen = corpus_pipeline.quality_classifier(spark, docs.where("length(text) > 9"), folder)
    assert ids(chosen).count(None) == 1 and chosen.where("doc_id % 4 = 0").count() <= 2 and chosen.count() >= 130


def test_texts_that_stay_are_not_shuffled(spark):
    rows = [(k, f"text {k}") for k in range(400)] + [(7, "text 7"), (8, "text 8")]
    judged = spark.createDataFrame([(k, k % 10 > 0) for k, _ in rows], "doc_id long, kept boolean")
    docs, key = documents(spark, rows), F.col("doc_id")
    kept = corpus_pipeline._chosen(docs, judged, key)
    assert ids(kept) == sorted((k for k, _ in rows if k % 10), key=str)
    assert ids(corpus_pipeline._chosen(docs, judged, key, one_each=True)) == sorted((k for k in range(400) if k % 10), key=str)
    # the branch of the texts that stay reads and filters only
    branches = kept._jdf.queryExecution().optimizedPlan().children()
    assert "Join" not in branches.head().toString() and "Join" in branches.last().toString()
