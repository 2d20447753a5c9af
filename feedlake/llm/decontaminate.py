"""Find passages of benchmark items in documents, and cut them out.

Each run of documents (a shard) gets an FM-index over its words, and every window of
the benchmark items is searched in it backwards. Words that no item holds cannot be
part of an occurrence, so they only separate the runs that are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.fm_index import FMIndex
from feedlake.llm.tables import stored
from feedlake.llm.words import ALPHANUMERIC, SHORT_SLICE_BYTES, find_words, text_slices, word_hashes

#: Characters of item texts that are searched in one go and sent to every task.
BLOCK_CHARS = 8_000_000

_SPAN = T.StructType([T.StructField(name, T.LongType()) for name in ("first_word", "end_word", "start", "end")])
PASSAGES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(_SPAN)),
                         T.StructField("items", T.ArrayType(T.StringType()))])


@dataclass
class Phrases:
    """The windows of a block of items as symbols; symbol 0 is any other word."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    ids: list[str | None]


def _phrases(ids: list[str | None], texts: list[str | None], window: int) -> Phrases:
    hashes, starts, lengths, item, place = [], [], [], [], 0
    for first, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes.append(word_hashes(words))
        for k, (a, z) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if z > a:
                own = np.arange(a, max(a + 1, z - window + 1))
                starts.append(own + place)
                lengths.append(np.full(len(own), min(window, z - a)))
                item.append(np.full(len(own), first + k))
        place += len(words.starts)
    whole = np.concatenate([*hashes, np.empty(0, dtype=np.uint64)])
    vocabulary, symbols = np.unique(whole, return_inverse=True)
    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([*parts, np.empty(0, dtype=np.int64)])
    return Phrases(vocabulary, symbols + 1, joined(starts), joined(lengths), joined(item), ids)


def _indexed_runs(symbols: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words of one text, each closed by a separator, and the word number of every symbol."""
    known = symbols > 0
    change = np.append(True, text[1:] != text[:-1])[: len(text)]
    starts = np.flatnonzero(known & (change | ~np.append(False, known[:-1])[: len(known)]))
    ends = np.flatnonzero(known & (np.append(change[1:], True) | ~np.append(known[1:], False))[: len(known)]) + 1
    long_enough = ends - starts >= shortest
    starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
    firsts = np.cumsum(sizes) - sizes
    word = np.repeat(starts - firsts, sizes) + np.arange(sizes.sum())
    run = np.append(symbols, 0)[word]
    run[firsts + sizes - 1] = 0
    return run, word


def _search(phrases, text_at: int, earlier_at: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p: Phrases = phrases.value
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[p.vocabulary & np.uint64(0xFFFF)] = True
        for batch in batches:
            earlier = batch.column(earlier_at).to_pylist() if earlier_at is not None else None
            found: list[dict] = []
            for first, data, offsets in text_slices(batch.column(text_at), SHORT_SLICE_BYTES):
                words = find_words(data, offsets, ALPHANUMERIC)
                hashes = word_hashes(words)
                symbols = np.zeros(len(hashes), dtype=np.int64)
                likely = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
                if len(likely):
                    at = np.minimum(np.searchsorted(p.vocabulary, hashes[likely]), len(p.vocabulary) - 1)
                    symbols[likely] = np.where(p.vocabulary[at] == hashes[likely], at + 1, 0)
                runs, word = _indexed_runs(symbols, words.text, int(p.lengths.min(initial=1 << 40)))
                edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                items: dict[int, set[str]] = {}
                if len(runs):
                    pattern, place = FMIndex(runs, len(p.vocabulary)).search(p.symbols, p.starts, p.lengths)
                    start = word[place]
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + p.lengths[pattern], -1)
                    pairs = np.unique(np.stack([words.text[start], p.item[pattern]]), axis=1)
                    for text, item in pairs.T.tolist():
                        items.setdefault(text, set())
                        if p.ids[item] is not None:
                            items[text].add(p.ids[item])
                if earlier:
                    for k in range(len(offsets) - 1):
                        for span in earlier[first + k]["spans"]:
                            edges[words.bounds[k] + span["first_word"]] += 1
                            edges[words.bounds[k] + span["end_word"]] -= 1
                        if earlier[first + k]["items"]:
                            items.setdefault(k, set()).update(earlier[first + k]["items"])
                found += _per_text(words, np.cumsum(edges)[:-1] > 0, items)
            columns = [c for k, c in enumerate(batch.columns) if k != earlier_at]
            names = [n for k, n in enumerate(batch.schema.names) if k != earlier_at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _ARROW)], [*names, "passages"])
    return run


_ARROW = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([(f.name, pa.int64()) for f in _SPAN.fields]))),
                    ("items", pa.list_(pa.string()))])


def _per_text(words, hit: np.ndarray, items: dict[int, set[str]]) -> list[dict]:
    """Merged spans of hit words per text; start and end count characters."""
    change = np.zeros(len(hit) + 1, dtype=bool)
    change[words.bounds] = True
    starts = np.flatnonzero(hit & (change[:-1] | ~np.append(False, hit[:-1])[: len(hit)]))
    ends = np.flatnonzero(hit & (change[1:] | ~np.append(hit[1:], False)[: len(hit)])) + 1
    rows = [{"n_words": n, "spans": [], "items": sorted(items.get(k, ()))} for k, n in enumerate(np.diff(words.bounds).tolist())]
    if len(starts):
        characters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        for a, z in zip(starts.tolist(), ends.tolist()):
            text = int(words.text[a])
            base = characters[words.offsets[text]]
            rows[text]["spans"].append({"first_word": a - int(words.bounds[text]), "end_word": z - int(words.bounds[text]),
                                        "start": int(characters[words.starts[a]] - base),
                                        "end": int(characters[words.ends[z - 1]] - base)})
    return rows


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``passages``: word count, merged spans of benchmark words, and the items found.

    Words are runs of digits, ASCII letters (A-Z taken as a-z) and characters beyond ASCII. A window is
    ``window`` neighbouring words of one item; an item of fewer words is one window. Every document word
    inside an occurrence of any window belongs to a span. The items are a stated set of questions: they are
    searched in blocks of bounded size, each against all documents. A NULL or empty text has no words; an
    item with a NULL id is searched but not named; an item id given twice is named once. A column
    ``passages`` that ``docs`` already has is replaced.
    """
    if "passages" in docs.columns:
        docs = docs.drop("passages")
    base = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema.fields])
    schema = T.StructType([*base.fields, T.StructField("passages", PASSAGES)])
    text_at, found = docs.columns.index(text_column), None
    blocks = _item_blocks(benchmark, item_column, item_text_column)
    for ids, texts in blocks:
        phrases = docs.sparkSession.sparkContext.broadcast(_phrases(ids, texts, window))
        found = (found or docs).mapInArrow(_search(phrases, text_at, len(base.fields) if found else None), schema)
    if found is None:
        phrases = docs.sparkSession.sparkContext.broadcast(_phrases([], [], window))
        found = docs.mapInArrow(_search(phrases, text_at, None), schema)
    return found


def hit_words() -> Column:
    """Words of a document inside any span of ``passages``."""
    return F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def without_passages(text_column: str = "text") -> Column:
    """The text with the spans of ``passages`` cut out; what stood around a cut is joined by a line break."""
    spans, text = F.col("passages.spans"), F.col(text_column)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, z: F.substring(text, (a + 1).cast("int"), (z - a).cast("int")))
    return F.when(F.size(spans) > 0, F.array_join(kept, "\n")).otherwise(text)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the benchmark passages in ``text``; what stood around a cut is joined by a line break.

    Words around a cut can form a passage again, so texts that were cut are searched once more,
    until none is. Each search takes the texts cut in the one before and every cut shortens them.
    ``benchmark`` and odd rows are as in ``find_passages``.
    """
    columns, clean = docs.columns, []
    while True:
        found = find_passages(docs, benchmark, window)
        cut = stored(found.withColumn("text", without_passages()).withColumn("passages", F.size("passages.spans") > 0), "cut_passages")
        clean.append(cut.where("not passages").select(columns))
        docs = cut.where("passages").select(columns)
        if docs.isEmpty():
            return reduce(DataFrame.unionAll, clean)
