"""Quality rules: plain text counts, and how a public vocabulary splits a text compared with its language."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.tables import stored
from feedlake.llm.tokens import tokenizer_folder
from feedlake.llm.words import SHORT_SLICE_BYTES, SPACED, Words, find_words, mix, ngram_hashes, span_hashes, text_slices, word_hashes

PIECES_FILE = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
#: Words whose pieces a task remembers at a time.
MEMORY = 300_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


def _twice(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries of texts, in order: equal to another entry of the same text; equal to an earlier one."""
    _, first, inverse, counts = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                          return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(hashes))


def _sum(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(text, weights=values, minlength=texts).astype(np.int64)


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated three-word windows."""
    texts, data = len(words.offsets) - 1, words.data
    letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)))])

    hashes = word_hashes(words, fold=False)
    windows = ngram_hashes(hashes, 3)
    own = np.flatnonzero(words.text[: len(windows)] == words.text[2:]) if len(windows) else np.empty(0, dtype=np.int64)
    again, _ = _twice(words.text[own], windows[own])
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        repeated[own[again] + k] = True

    breaks = np.zeros(256, dtype=bool)
    breaks[10] = True
    lines = find_words(data, words.offsets, ~breaks)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, earlier = _twice(lines.text[worded], span_hashes(lines, lines.starts[worded], lines.ends[worded], fold=False))
    return {"n_words": np.diff(words.bounds), "word_chars": _sum(words.text, letters[words.ends] - letters[words.starts], texts),
            "n_symbols": np.diff(symbols[words.offsets]), "n_dup_lines": _sum(lines.text[worded], earlier, texts),
            "n_repeat_words": _sum(words.text, repeated, texts)}


class WordPieces:
    """Pieces of each different word; a word is split on its own, as after a space."""

    def __init__(self, folder: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        self.is_byte = np.array([self._model.is_byte(k) for k in range(self._model.get_piece_size())])
        self._forget()

    def _forget(self) -> None:
        """Start without known words: sorted hashes, and where the pieces of each word begin and end."""
        self._hashes, self._pieces = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
        self._begins = self._ends = np.empty(0, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._model.encode(words, num_threads=1)
        ends = len(self._pieces) + np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        begins = np.append(len(self._pieces), ends)[:-1]
        self._pieces = np.concatenate([self._pieces, np.fromiter(chain.from_iterable(ids), dtype=np.int32)])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._begins, self._ends = np.concatenate([self._begins, begins])[order], np.concatenate([self._ends, ends])[order]

    def measures(self, words: Words) -> dict[str, np.ndarray]:
        """Per text: code points per token, share of byte-fallback tokens, and entropy of the tokens in bits."""
        texts = len(words.offsets) - 1
        different, first, inverse = np.unique(word_hashes(words, fold=False), return_index=True, return_inverse=True)
        missing = np.flatnonzero(np.searchsorted(self._hashes, different) == np.searchsorted(self._hashes, different, "right"))
        if len(self._hashes) + len(missing) > MEMORY:
            self._forget()
            missing = np.arange(len(different))
        if len(missing):
            raw = words.data.tobytes()
            spans = zip(words.starts[first[missing]].tolist(), words.ends[first[missing]].tolist())
            self._learn(different[missing], [raw[a:z].decode() for a, z in spans])
        known = np.searchsorted(self._hashes, different)
        begin, count = self._begins[known][inverse], (self._ends - self._begins)[known][inverse]
        at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        token, text = self._pieces[at], np.repeat(words.text, count)
        total = np.maximum(1, np.bincount(text, minlength=texts))
        pair, times = np.unique(text * np.int64(len(self.is_byte)) + token, return_counts=True)
        of = pair // len(self.is_byte)
        share = times / total[of]
        letters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        chars = _sum(words.text, letters[words.ends] - letters[words.starts], texts)
        return {"chars_per_token": chars / total, "byte_share": np.bincount(text, weights=self.is_byte[token], minlength=texts) / total,
                "token_entropy": np.bincount(of, weights=-share * np.log2(share), minlength=texts)}


def _measure(text_at: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(folder)
        for batch in batches:
            parts = []
            for _, data, offsets in text_slices(batch.column(text_at), SHORT_SLICE_BYTES):
                words = find_words(data, offsets, SPACED)
                parts.append(text_counts(words) | pieces.measures(words))
            columns = [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind)
                       for names, kind in ((COUNTS, pa.int64()), (MEASURES, pa.float64())) for name in names]
            kept = [c for k, c in enumerate(batch.columns) if k != text_at]
            yield pa.RecordBatch.from_arrays([*kept, *columns], [*[n for n in batch.schema.names if n != batch.schema.names[text_at]],
                                                                *COUNTS, *MEASURES])
    return run


def text_measures(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``lang``, ``text``) with the counts and vocabulary measures of each text instead of the text."""
    schema = T.StructType([*docs.drop("text").schema.fields, *[T.StructField(n, T.LongType()) for n in COUNTS],
                           *[T.StructField(n, T.DoubleType()) for n in MEASURES]])
    return docs.mapInArrow(_measure(docs.columns.index("text"), tokenizer_folder(tokenizer_dir)), schema)


#: Distance from the middle half of a language's documents, in widths of it: one measure beyond the
#: outer fence rejects a document, and so do two beyond the inner one.
INNER_FENCE, OUTER_FENCE = 1.25, 4.0
#: The middle half is taken to be at least this wide.
LEAST_WIDTH = {"chars_per_token": 0.03, "byte_share": 0.01, "token_entropy": 0.1}


def quality_verdicts(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """One row per document with its counts and measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated three-word windows. For the
    other documents each language (NULL is one too) gives bands from the quartiles of all its documents;
    ``kept`` is false outside them. A NULL or empty text has no words and fails. Repeated rows are judged each;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(text_measures(texts, tokenizer_dir).withColumn("base_failed", failed), "text_measures")
    bands = (measured.where(~F.col("base_failed")).groupBy("lang")
             .agg(*[F.percentile_approx(m, [0.25, 0.75]).alias(f"{m}_band") for m in MEASURES])
             .withColumnRenamed("lang", "band_lang"))

    def distance(measure: str):
        low, high = F.col(f"{measure}_band")[0], F.col(f"{measure}_band")[1]
        outside = F.greatest(low - F.col(measure), F.col(measure) - high)
        return outside / F.greatest(high - low, F.lit(LEAST_WIDTH[measure]))

    beyond_outer = F.greatest(*[distance(m) for m in MEASURES]) > OUTER_FENCE
    beyond_inner = sum((distance(m) > INNER_FENCE).cast("int") for m in MEASURES) >= 2
    outside = F.coalesce(beyond_outer | beyond_inner, F.lit(False))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", "lang", *COUNTS, *MEASURES, "base_failed", (~F.col("base_failed") & ~outside).alias("kept")))
