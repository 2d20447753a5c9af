"""Groups against a comparison of all pairs."""

from itertools import combinations

import pytest

from feedlake.llm.jaccard import jaccard_groups
from tests.llm.texts import SPACED, corpus, documents, fold


def all_pairs(rows, size, percent):
    sets, head = {}, {}
    for i, text in rows:
        words = SPACED.findall(fold(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        head[i] = i

    def find(i):
        while head[i] != i:
            i = head[i]
        return i
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            head[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = corpus()
    got = jaccard_groups(documents(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, size, percent)


def test_near_copies_of_one_text_that_do_not_link_with_each_other(spark):
    base = [f"w{k}" for k in range(100)]
    rows = [(0, " ".join(base))] + [(k, " ".join(base[: 3 * k] + [f"new{k}"] + base[3 * k + 1 :])) for k in range(1, 30)]
    got = jaccard_groups(documents(spark, rows), 4, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, 4, 90)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (2, "A B c d e")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long")
    got = sorted(map(tuple, jaccard_groups(docs).collect()), key=str)
    assert [g[0] for g in got] == [2, 4, 4, None] and {g[2] for g in got if g[0]} == {2} and got[-1][2] is None
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_different_texts_with_one_id(spark):
    base = [f"w{k}" for k in range(60)]
    near = " ".join(base[:-1])
    rows = [(1, "something else entirely here"), (1, " ".join(base)), (8, near), (9, "alone as ever it was"), (5, "something else entirely here")]
    got = jaccard_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (5, 1), (8, 1), (9, 9)]
