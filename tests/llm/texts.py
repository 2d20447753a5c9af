"""Made-up texts for the tests: random words, near copies, odd rows."""

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(seed=5, count=120):
    """Texts of 1 to 300 invented words with exact and near copies, then NULL, empty, blank and odd ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß漢") for _ in range(r.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(count):
        if texts and r.random() < 0.4:
            own = r.choice(texts).split(" ")
            for _ in range(r.randint(0, 3)):
                own[r.randrange(len(own))] = r.choice(words)
        else:
            own = [r.choice(words) for _ in range(r.choice([1, 3, 60, 120, 300]))]
        texts.append(" ".join(own))
    odd = [None, "", " \n\t ", "One", "one", "a b c\x1cd", "x  y \n\n z ", "<|endoftext|> it's", "long " * 5000]
    return list(enumerate(texts + odd))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "s", len(t or "")) for i, t in rows], SCHEMA)
