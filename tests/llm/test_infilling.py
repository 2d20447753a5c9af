"""Fill-in-the-middle texts against cuts found with a regular expression, and back to the text."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from feedlake.llm.infilling import fill_in_middle, restored_text
from tests.llm.texts import corpus, documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, seed):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or form % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_cut_and_give_the_text_back(spark):
    texts = [t for _, t in corpus()] + ["a <P> b", "<S>", "x<M>", "< P > <P", "<S <M", "é\x0b漢  \x7f\x08\t", "   ", "\x00 \x00", "ends in space \n"] * 8
    texts += ["\t".join("ab漢" * (k % 4) + " " * (k % 3) for k in range(n)) for n in range(60)] + ["wörd " * 1_000_000]
    rows = [*enumerate(texts), (None, "no id at all"), (3, texts[3]), (3, texts[3])]
    docs = documents(spark, rows).withColumn("form", F.lit(1))
    got = fill_in_middle(docs, seed=7).withColumn("back", restored_text())
    got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in got.collect())
    assert got == sorted((str(k), *plain(k, t, 7), t or "") for k, t in rows)
    assert {g[2] for g in got} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
