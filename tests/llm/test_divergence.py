"""Distances between sources and marking terms against a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feedlake.llm.divergence import source_divergence
from tests.llm.texts import fold

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs, top):
    docs, counts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, found = lang or "", source or "", TERM.findall(fold(text))
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        langs[lang].update(found)
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(count, t):
            return 1 + 1_000_000_000 * (count[t] + 5) // (sum(count[k] for k in kept) + 5 * len(kept))
        pairs = [(sum(abs(share(own, t) - share(c, t)) for t in kept), s) for (la, s), c in counts.items() if la == lang and s != source]
        more = [(share(own, t) - share(langs[lang], t), t) for t in kept if own[t]]
        for part, found, last in (("pair", pairs, None), ("term", [m for m in more if m[0] > 0], top)):
            found.sort(key=lambda m: (-m[0], m[1].encode()))
            out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found[:last])]
    return sorted(out)


def rows_of(count=400):
    r = random.Random(2)
    parts = ["Ab", "é", "thing", "漢字", "ß", "longer", "Zz", "ending"]
    words = ["".join(r.choice(parts) for _ in range(r.randint(1, 6))) for _ in range(250)]
    def text():
        return "".join(r.choice(words) + r.choice([" ", "-", "1", "\n", "\x7f"]) for _ in range(r.choice([1, 30, 200])))
    rows = [(r.choice(["en", "fr", None]), r.choice("aaabc"), text()) for _ in range(count)]
    return rows + [rows[0]] * 40 + [("en", "blank", None), ("en", None, "12 ..."), ("xx", "a", ""), ("xx", "b", "once"), ("yy", "only", "one " * 9)]


@pytest.mark.parametrize("min_docs", [30, 3])
def test_divergence_equals_a_plain_count(spark, min_docs):
    rows = rows_of()
    docs = spark.createDataFrame([(*row, k, k) for k, row in enumerate(rows)], "lang string, source string, text string, term long, value long")
    got = source_divergence(docs.repartition(5), min_docs, top_terms=10).collect()
    assert sorted(map(tuple, got)) == plain(rows, min_docs, 10)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
