"""Quality verdicts, the importance sample, language scores, license notices and quotations."""

import math
import random
import textwrap
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from feedlake.llm import fertility
from feedlake.llm.fertility import quality_verdicts
from feedlake.llm.importance import resample
from feedlake.llm.licenses import TEMPLATES, scan_licenses
from feedlake.llm.maxent import language_scores
from feedlake.llm.quotations import quoted_conversations
from feedlake.llm.tokens import tokenizer_folder
from tests.llm.texts import SPACED, corpus, documents, fold


def test_counts_of_whole_texts(spark):
    rows = corpus() + [(900, "a b c\na b c\n\nx a b c #1 <t>\nA b c"), (901, "z " * 200)]
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, rows)).collect()}
    for i, text in rows:
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)} if len(words) < 400 else set(range(len(words)))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), i
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.base_failed and r.kept)
    assert quality_verdicts(documents(spark, rows).limit(0)).count() == 0


def _made_up(r, words, count):
    return " ".join(r.choice(words) for _ in range(count))


def test_measuring_texts_takes_little_memory():
    # made-up texts: 8 MB, of words that come again
    texts = [" ".join(f"word{(k * n) % 5000}" for n in range(1, 1001)) for k in range(1, 901)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    tracemalloc.start()
    rows = sum(measured.num_rows for measured in fertility._measure(0, tokenizer_folder(None))(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 150e6


def test_held_out_documents_are_told_apart(spark):
    r = random.Random(1)
    good, bad = [f"good{k}" for k in range(300)], [f"bad{k}" for k in range(300)]
    rows = [(k, _made_up(r, good if k % 4 else bad, 80)) for k in range(400)] + [(1000, None), (1001, "")]
    targets = spark.createDataFrame([(k,) for k in range(200) if k % 4], "doc_id long")
    got = {x.doc_id: x for x in resample(documents(spark, rows), targets).collect()}
    assert sum(got[k].kept for k in range(200, 400) if not k % 4) <= 2
    # with room for the wanted texts alone, exactly these are drawn: no noise bridges the gap between the weights
    drawn = {x.doc_id: x.kept for x in resample(documents(spark, rows), targets, keep=300).collect()}
    assert all(drawn[k] == bool(k % 4) for k in range(400))
    assert got[1000].log_weight == got[1001].log_weight == 0
    assert sum(x.kept for x in resample(documents(spark, rows), targets, keep=17).collect()) == 17
    assert all(x.kept for x in resample(documents(spark, rows), targets.limit(0)).collect())


def test_insults_decide_and_length_does_not(spark):
    """Made-up texts of one vocabulary; every fourth holds a made-up insult in fifty words."""
    r = random.Random(2)
    words, insults = [f"word{k}" for k in range(3000)], [f"insult{k}" for k in range(5)]
    lengths = [r.choice([60, 100, 200, 400, 3000 if k % 4 else 400]) for k in range(1200)]
    rows = [(k, " ".join(r.choice(words if k % 4 or j % 50 else insults) for j in range(n))) for k, n in enumerate(lengths)]
    targets = spark.createDataFrame([(k,) for k in range(600) if k % 4], "doc_id long")
    kept = {x.doc_id: x.kept for x in resample(documents(spark, rows), targets).collect()}
    later = range(600, 1200)
    assert sum(kept[k] for k in later if not k % 4) <= 0.1 * 150
    long = [k for k in later if lengths[k] == 3000]
    assert sum(kept[k] for k in long) >= 0.9 * len(long)


def test_scores_beat_word_counts_on_held_out_texts(spark):
    r = random.Random(3)
    sides = [[f"{k}{side}" for k in range(40)] + ["the"] * 10 for side in ("ab", "yz")]
    rows = [(k, _made_up(r, sides[k % 2], 60)) for k in range(300)] + [(500, None), (501, "new " * 3)]
    got = language_scores(documents(spark, rows), F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    tokens = {i: SPACED.findall(fold(t)) + ["\n"] for i, t in rows}
    count = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total, different = sum(count.values()), len(count)
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        x = got.loc[i]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert abs(x.base_score - base) < 1e-6 * max(1, abs(base)) and x.score < 0
    held_out = got[got.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
    assert language_scores(documents(spark, rows).limit(0), F.lit(False)).count() == 0


def test_license_wording(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "Released under the new MIT License."), (3, None), (4, "no notice"),
            (5, "This work is licensed under the GNU General Public License, version 2.")]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert set(got) == {1, 2, 5} and got[1].license_id == got[2].license_id == "MIT" and got[5].license_id == "GPL-3.0"
    assert got[1].exact and got[1].line == 1 and not got[2].exact and got[2].added == ["new"]
    assert (got[5].missing, got[5].added) == (["3"], ["2"])


def test_license_notices_inside_lines_and_of_unknown_licenses(spark):
    rows = [(1, "The code is on our site. Released under the MIT License. Ask the team for more."),
            (2, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
            (3, "Released under the Zlib License."), (4, "word " * 20000 + TEMPLATES["BSD-3-Clause"] + " word" * 20000)]
    found = scan_licenses(documents(spark, rows + rows[:1])).collect()
    got = {r.doc_id: (r.license_id, r.exact) for r in found}
    assert got == {1: ("MIT", True), 2: (None, False), 3: (None, False), 4: ("BSD-3-Clause", True)}
    assert [r.notice for r in found if r.doc_id == 1] == 2 * ["Released under the MIT License"]
    assert scan_licenses(documents(spark, rows).limit(0)).count() == 0


def test_wrapped_license_notices_are_whole(spark):
    rows = [(k, "Intro.\n\n" + textwrap.fill(TEMPLATES[name], 80) + tail) for k, (name, tail) in enumerate([
        ("MIT-permission", ", including without\nlimitation the rights to use it"), ("BSD-3-Clause", "\nMore."), ("CC-BY-4.0", "\nMore.")])]
    header = TEMPLATES["Apache-2.0-header"].replace("; ", ";\n").replace(". ", ".\n").replace(" at ", " at\n\n    ")
    rows.append((3, "Intro.\n\n" + header + "\n\nMore."))
    got = [(r.doc_id, r.line, r.license_id, r.exact) for r in scan_licenses(documents(spark, rows)).collect()]
    assert sorted(got) == [(0, 2, "MIT-permission", True), (1, 2, "BSD-3-Clause", True), (2, 2, "CC-BY-4.0", True),
                           (3, 2, "Apache-2.0-header", True)]


def test_conversations_follow_quotations(spark):
    """Made-up mail: 4 answers 2, which answers 1; 5 answers 3; 6 quotes words that nobody wrote; 7 has an id only."""
    mail = [(1, "Hello  all"), (2, "> Hello all\nHi!"), (3, "Other"), (4, "> > hello all\n> Hi!\nFine\nthanks"),
            (5, "I agree\n>Other\nwith this"), (6, "> lost words\nhm"), (7, None), (7, None), (None, "x")]
    got = {r.message_id: tuple(r)[:2] + (r.parent_id, r.text) for r in quoted_conversations(
        spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, "Hello  all"), 2: (1, 1, 1, "Hi!"), 4: (1, 2, 2, "Fine\nthanks"), 3: (3, 0, None, "Other"),
                   5: (3, 1, 3, "I agree\nwith this"), 6: (6, 0, None, "hm"), 7: (7, 0, None, "")}


def test_trimmed_quotations_find_their_message(spark):
    """Made-up mail: 2 quotes a sentence, 3 a paragraph, 4 a line, 5 two of the sentences with a cut between them."""
    mail = [(1, "Dear all. The pump is\nbroken again!\n\nWho can look at it? I am away.\nRegards"), (2, "> The pump is broken again!\nOh"),
            (3, "> Who can look at it? I am away.\nMe"), (4, "> broken again!\nSad"), (5, "> Dear all. [...] \n> Who can look at it?\nNot me"),
            (6, "> Who could look?\nUnknown words")]
    got = {r.message_id: r.parent_id for r in quoted_conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 1, 5: 1, 6: None}
