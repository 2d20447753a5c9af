"""Find license notices in texts by how well known notices help to compress them."""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording of common public license notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files (the \"Software\"), to deal in the Software without restriction",
}

_CUE = re.compile(r"licen[cs]|copyright|copyleft|warrant|redistribut|permission is hereby", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Changed words in a row over which a notice goes on.
GAP = 3
#: Differing words for each word of a template, from which on a notice is another license's.
DIFFERENT = 0.25
#: Words that a notice shares with a template's wording, or half of the wording if that is less.
SHARED = 10

_FOUND = ("doc_id long, block int, line int, notice string, license_id string, plain_bytes int, template_bytes int, reduction double, "
          "missing array<string>, added array<string>, exact boolean")


def _cue_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of runs of neighbouring lines that each hold a word of license notices."""
    start, at = None, 0
    for line in text.split("\n"):
        if _CUE.search(line):
            start = at if start is None else start
        elif start is not None:
            yield start, at - 1
            start = None
        at += len(line) + 1
    if start is not None:
        yield start, len(text)


def _triples(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], words[2:]))


def _whole_notice(text: str, start: int, end: int, templates: list[tuple[list[str], set]]) -> tuple[int, int]:
    """The span of the lines with what goes on before and after them in the words of a template, over line breaks and blank lines."""
    own = _triples(_WORD.findall(text[start:end].lower()))
    first, last = start, end
    for words, triples in templates:
        if own & triples and not triples <= own:
            reach = 2 * sum(len(w) + 1 for w in words) + 100
            found = list(_WORD.finditer(text, max(0, start - reach), end + reach))
            low, high = sum(w.start() < start for w in found), sum(w.start() < end for w in found)
            same = difflib.SequenceMatcher(None, words, [w[0].lower() for w in found], autojunk=False).get_matching_blocks()[:-1]
            for a, b, size in same:
                if b + size > high and (size >= 3 and b <= high + GAP and b + size >= high + 3 or b <= high and a + size == len(words)):
                    high = b + size
                    last = max(last, found[high - 1].end())
            for a, b, size in reversed(same):
                if b < low and (size >= 3 and b + size >= low - GAP and b <= low - 3 or b + size >= low and a == 0):
                    low = b
                    first = min(first, found[low].start())
    return first, last


def blocks(text: str, templates: list[tuple[list[str], set]]) -> Iterator[tuple[int, str]]:
    """Candidate notices with the number of their first line: lines with a word of license notices, and the wording around them
    that belongs to the same template."""
    if not _CUE.search(text):
        return
    done = 0
    for start, end in _cue_lines(text):
        start = max(start, done)
        if start < end and _CUE.search(text, start, end):
            first, last = _whole_notice(text, start, end, templates)
            first = max(first, done)
            yield text.count("\n", 0, first), text[first:last]
            done = last


def _compare(wording: list[str], words: list[str]) -> tuple[int, int, int, list[str], list[str]]:
    """Where ``words`` hold the wording: first word and end, number of shared words, and the words missing and added there.

    The place grows from the longest run of equal words to neighbouring runs that are long or close.
    """
    same = difflib.SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks()[:-1]
    if not same:
        return 0, 0, 0, wording, []
    first = last = max(range(len(same)), key=lambda k: same[k].size)
    while last + 1 < len(same) and (same[last + 1].size >= GAP or same[last + 1].b - same[last].b - same[last].size <= GAP):
        last += 1
    while first and (same[first - 1].size >= GAP or same[first].b - same[first - 1].b - same[first - 1].size <= GAP):
        first -= 1
    same = same[first : last + 1]
    start, end = same[0].b, same[-1].b + same[-1].size
    # a few words missing at an end were changed to those in their place
    before, after = same[0].a, len(wording) - same[-1].a - same[-1].size
    start, end = start - min(start, before if before <= GAP else 0), min(len(words), end + (after if after <= GAP else 0))
    shared_wording, shared_words = [{k + j for k, size in runs for j in range(size)}
                                    for runs in ([(m.a, m.size) for m in same], [(m.b, m.size) for m in same])]
    return (start, end, len(shared_words), [w for k, w in enumerate(wording) if k not in shared_wording],
            [words[k] for k in range(start, end) if k not in shared_words])


class Matcher:
    """Ranks templates for a block by compressed size, then compares the wording of all that save bytes."""

    def __init__(self, templates: dict[str, str]):
        options = {"level": 9, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self._plain = zstandard.ZstdCompressor(**options)
        self._primed = {name: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options) for name, text in templates.items()}
        self._words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.wordings = [(words, _triples(words)) for words in self._words.values()]
        self.match = lru_cache(maxsize=10_000)(self._match)

    def _match(self, block: str) -> tuple:
        """The notice's place in the block, and the winner with its sizes and wording differences, if there is one."""
        data, found = block.encode(), list(_WORD.finditer(block))
        words, plain = [w[0].lower() for w in found], len(self._plain.compress(data))
        confirmed = []
        for size, name in sorted((len(c.compress(data)), name) for name, c in self._primed.items()):
            if size < plain:
                wording = self._words[name]
                start, end, shared, missing, added = _compare(wording, words)
                # wording that is cut short is no other license's, but changed wording may be
                changed = len(added) + min(len(missing), len(added))
                if shared >= min(SHARED, len(wording) / 2) and changed <= DIFFERENT * len(wording):
                    confirmed.append((len(missing) + len(added) - shared, size, name, start, end, missing, added))
        if not confirmed:
            return 0, len(block), None, None, None, None, [], [], False
        _, size, name, start, end, missing, added = min(confirmed)
        return (found[start].start(), found[end - 1].end(), name, plain, size, 1 - size / plain, missing, added, not missing and not added)


def _scan(templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.float64(),
                 pa.list_(pa.string()), pa.list_(pa.string()), pa.bool_()]
        names = [field.split()[0] for field in _FOUND.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, (line, block) in enumerate(blocks(text or "", matcher.wordings)):
                    start, end, *match = matcher.match(block)
                    rows.append((doc_id, number, line + block.count("\n", 0, start), block[start:end], *match))
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per candidate block with the license notice it comes closest to.

    ``templates`` maps license ids to their wording. A block is compressed with each as a dictionary, and its words are
    compared with the wording of all that save bytes; the one that shares most words beyond the different ones wins. ``notice`` is the
    part of the block that holds the wording, wherever in a line it stands. ``missing`` and ``added`` are the words that it lacks or has
    beside the template; ``exact`` says there are none. A block whose wording is no template's has a NULL license and is
    given whole. Texts without candidate lines, empty ones and NULL give no rows; repeated rows are scanned each; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scan(templates or TEMPLATES), _FOUND)
