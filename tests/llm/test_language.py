"""Predicted languages: held-out accuracy, the kernel against plain sets, odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import language
from tests.llm.texts import documents


def made_up(r, letters, count):
    """Words of a made-up language that prefers some letters."""
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(count))


def test_kernel_is_the_mean_cosine_of_letter_sequences():
    texts = ["Ab, cab!", "abba 12 cab", "q", "ab cab abba"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])

    def sets(text):
        codes = []
        for c in text.lower():
            c = c if c.isalpha() else " "
            if c != " " or codes[-1:] != [" "]:
                codes.append(c)
        return [{tuple(codes[k : k + n]) for k in range(len(codes) - n + 1)} for n in (1, 2, 3)]
    found = language.sequence_sets(np.frombuffer(data, dtype=np.uint8), offsets)
    got = language.Kernel.of(found[:2]).values(found)
    for a, row in zip(texts, got):
        for b, value in zip(texts[:2], row):
            cosines = [len(x & y) / max(1, len(x) * len(y)) ** 0.5 for x, y in zip(sets(a), sets(b))]
            assert value == pytest.approx(sum(cosines) / 3, abs=1e-5)


def test_held_out_documents_get_their_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.predict_languages(docs.where(held_out), language.fit_languages(docs.where(~held_out)))
    known = docs.where("lang is not null").select("doc_id", "lang").distinct()
    right, total = found.join(known, "doc_id").where("lang_pred != 'und'").agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert total > 100 and right >= 0.97 * total


def test_one_common_text_does_not_crowd_out_a_language_and_odd_rows_have_a_result(spark):
    r = random.Random(4)
    kinds = {"aa": "abcdeé", "bb": "defgh", "cc": "зийкл"}
    rows = [(k, lang, made_up(r, letters, r.choice([5, 40, 400]))) for k, (lang, letters) in enumerate(sorted(kinds.items()) * 40)]
    rows += [(k, "aa", rows[0][2]) for k in range(1000, 3000)] + [(5000, None, "abc"), (5001, "bb", None), (5002, "bb", "12 +?"), (5003, "aa", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("score", F.lit("x"))
    model = language.fit_languages(docs)
    assert model.languages == ["aa", "bb", "cc"]
    test = [(k, made_up(r, kinds[lang], 300_000 if k < 3 else 30)) for k, lang in enumerate(sorted(kinds) * 10)]
    odd = [(100, None), (101, ""), (102, "12 + 3 …"), (None, test[0][1]), (103, test[1][1]), (103, test[1][1])]
    got = language.predict_languages(documents(spark, test + odd), model).collect()
    assert len(got) == len(test) + len(odd) and all(0 <= x.score <= 1 for x in got)
    found = {x.doc_id: x.lang_pred for x in got}
    assert [found[k] for k in range(30)] == sorted(kinds) * 10
    assert [found[k] for k in (100, 101, 102, None, 103)] == ["und", "und", "und", "aa", "bb"]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = language.fit_languages(docs.where("lang is null and text = ''"))
    assert model is None and {(x.lang_pred, x.score) for x in language.predict_languages(docs, model).collect()} == {("und", 0.0)}
    assert language.predict_languages(docs.limit(0), language.fit_languages(docs)).count() == 0
