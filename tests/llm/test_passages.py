"""Benchmark passages against a search of every window, and the index on its own."""

import numpy as np
import pytest
import re

from feedlake.llm import decontaminate
from feedlake.llm.fm_index import FMIndex
from tests.llm.texts import corpus, documents, fold

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_index_finds_every_place():
    r = np.random.default_rng(3)
    text = np.append(r.integers(0, 4, 400), 0)
    index = FMIndex(text, 3)
    patterns = [r.integers(1, 4, n) for n in (1, 2, 3, 5, 8) for _ in range(10)]
    lengths = np.array([len(p) for p in patterns])
    pattern, place = index.search(np.concatenate(patterns), np.cumsum(lengths) - lengths, lengths)
    want = {(k, i) for k, p in enumerate(patterns) for i in range(len(text) - len(p) + 1) if (text[i : i + len(p)] == p).all()}
    assert set(zip(pattern.tolist(), place.tolist())) == want and len(pattern) == len(want)


@pytest.mark.parametrize("block", [8_000_000, 200])
def test_passages_equal_a_search_of_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rows = corpus()
    items = [(k, " ".join((t or "").split(" ")[5:40]) or None) for k, t in rows[:40:4]] + [(77, rows[2][1][:9]), (None, "One"), (3, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows).withColumnRenamed("source", "passages")
    found = decontaminate.find_passages(docs, benchmark)
    got = {r[0]: r[1:] for r in found.select("doc_id", "passages.n_words", decontaminate.hit_words(), "passages.items").collect()}
    windows = [(tuple(w[k : k + 10]), i) for i, t in items for w in [WORD.findall(fold(t))] for k in range(max(1, len(w) - 9) if w else 0)]
    for i, text in rows:
        words, hit, names = WORD.findall(fold(text)), set(), set()
        for window, item in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= {str(item)} - {"None"}
        assert tuple(got[i]) == (len(words), len(hit), sorted(names)), i


def test_cut_texts_keep_what_stands_around(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    docs = documents(spark, [(1, f"Vor é {passage}, danach."), (2, "clean text"), (3, None), (4, passage)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = decontaminate.find_passages(docs, benchmark).select("doc_id", decontaminate.without_passages()).collect()
    assert dict(map(tuple, cut)) == {1: "Vor é \n, danach.", 2: "clean text", 3: None, 4: "\n"}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("size(passages.spans) > 0").count() == 0
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
