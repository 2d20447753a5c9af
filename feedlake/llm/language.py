"""Language of a text by a string kernel, kernel ridge regression and landmark texts.

Two texts are as alike as the letter sequences that they share: the kernel is the cosine of
their sets of one, two and three neighbouring letters, averaged over the three lengths. A few
landmark texts per language span the kernel's space (Nyström's method); there, one ridge
regression per language tells it from all others. A batch of texts is scored by two matrix
products, with the landmarks' sequences and with the regressions' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.words import text_slices

UNKNOWN = "und"
#: Texts per language that span the kernel's space, and that the regressions learn from.
LANDMARKS, EXAMPLES = 24, 400
RIDGE = 1e-3
#: Texts whose sequences are looked up at a time.
ROWS = 64

# Letters take the codes 1 to 58 without regard to case, a run of anything else the code 0.
# Bytes beyond ASCII differ by their last five bits.
_CODES = np.zeros(256, dtype=np.int32)
_CODES[65:91] = _CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 32
#: First place of the sequences of each length, and the end.
_PLACES = np.cumsum([0, 64, 64**2, 64**3])


def sequence_sets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which of all sequences of one to three letters it holds."""
    codes = _CODES[data]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (text[1:] != text[:-1])
    codes, text = codes[new], text[new]
    found = np.zeros((len(offsets) - 1, _PLACES[-1]), dtype=bool)
    flat, row = found.reshape(-1), text * _PLACES[-1]
    sequence = codes
    for length in (1, 2, 3):
        if length > 1:
            sequence = sequence[:-1] * 64 + codes[length - 1 :]
        inside = text[: len(sequence)] == text[length - 1 :]
        flat[(row[: len(sequence)] + _PLACES[length - 1] + sequence)[inside]] = True
    return found


def _sets_by_rows(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(column):
        for first in range(0, len(offsets) - 1, ROWS):
            own = offsets[first : first + ROWS + 1]
            yield sequence_sets(data[own[0] : own[-1]], own - own[0])


@dataclass
class Kernel:
    """Landmark texts, as weights of the sequences that they hold."""

    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, sets: np.ndarray) -> Kernel:
        places = np.flatnonzero(sets.any(axis=0))
        return cls(places, (sets * cls._scale(sets))[:, places].T.astype(np.float32))

    @staticmethod
    def _scale(sets: np.ndarray) -> np.ndarray:
        """One over the root of a text's number of sequences of the same length, for every place."""
        sizes = np.add.reduceat(sets, _PLACES[:-1], axis=1, dtype=np.int64)
        return np.repeat(1 / np.sqrt(3 * np.maximum(sizes, 1)), np.diff(_PLACES), axis=1).astype(np.float32)

    def values(self, sets: np.ndarray) -> np.ndarray:
        """Kernel values of texts with the landmarks."""
        sizes = np.stack([np.count_nonzero(sets[:, a:b], axis=1) for a, b in zip(_PLACES[:-1], _PLACES[1:])], axis=1)
        scale = (1 / np.sqrt(3 * np.maximum(sizes, 1))).astype(np.float32)
        length = np.searchsorted(_PLACES, self.places, side="right") - 1
        return (sets[:, self.places] * scale[:, length]) @ self.weights


@dataclass
class LanguageModel:
    languages: list[str]
    kernel: Kernel
    weights: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        return self.kernel.values(sets) @ self.weights


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(row).tobytes() for sets in _sets_by_rows(batch.column(1)) for row in sets]
        yield pa.record_batch([batch.column(0), pa.array(bits, pa.binary())], ["lang", "bits"])


def has_letter(column: str = "text") -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def _examples(training: DataFrame) -> DataFrame:
    """At most LANDMARKS + EXAMPLES different texts per language, by the texts' hashes, with their places from 1."""
    hashed = training.where(has_letter() & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    different, wanted = hashed.select("lang", "hash").distinct(), LANDMARKS + EXAMPLES
    # hashes are spread evenly: the smallest ones lie below a few times their share, so few rows per language are put in order
    share = different.groupBy("lang").agg((F.lit(4.0 * wanted) / F.count(F.lit(1))).alias("share"))
    low = different.join(F.broadcast(share), "lang").where(F.col("hash") / F.lit(2.0**64) + 0.5 <= F.col("share")).drop("share")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)
    return hashed.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text", "place")


def fit_languages(training: DataFrame) -> LanguageModel | None:
    """Learn from the ``lang`` and ``text`` of a bounded sample; None without a text that has letters and a language.

    The sample is the LANDMARKS + EXAMPLES different texts per language with the smallest hashes,
    so copies of a text count once and a language with few texts is learnt from all of them.
    """
    examples = _examples(training).persist()
    try:
        marks = examples.where(F.col("place") <= LANDMARKS).select("lang", "text").mapInArrow(_packed_sets, "lang string, bits binary").collect()
        if not marks:
            return None
        marks.sort()
        languages = sorted({row.lang for row in marks})
        sets = np.array([np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), count=_PLACES[-1]) for row in marks]).astype(bool)
        kernel = Kernel.of(sets)
        shared = training.sparkSession.sparkContext.broadcast(kernel)

        def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.concatenate([shared.value.values(s) for s in _sets_by_rows(batch.column(1))] or [np.empty((0, len(marks)))])
                yield pa.record_batch([batch.column(0), pa.array(found.astype(np.float64).tolist(), pa.list_(pa.float64()))], ["lang", "near"])
        rows = sorted(examples.select("lang", "text").mapInArrow(values, "lang string, near array<double>").collect())
    finally:
        examples.unpersist()
    near = np.array([row.near for row in rows])
    size, turn = np.linalg.eigh(kernel.values(sets).astype(np.float64))
    keep = size > 1e-6 * size[-1]
    to_space = turn[:, keep] / np.sqrt(size[keep])
    inputs = near @ to_space
    own = np.array([[row.lang == lang for lang in languages] for row in rows], dtype=np.float64)
    # every language weighs the same, however many examples it has
    weight = (1 / own.sum(axis=0))[own.argmax(axis=1)][:, None]
    solved = np.linalg.solve(inputs.T @ (weight * inputs) + RIDGE * np.eye(inputs.shape[1]), inputs.T @ (weight * own))
    return LanguageModel(languages, kernel, (to_space @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, ``lang_pred`` and ``score``.

    The prediction is the language whose regression gives the greatest value, the first in
    alphabetical order among equal ones; the score is that value, held between 0 and 1. Only the
    text is looked at, from beginning to end. NULL texts, texts without a letter and, without a
    model, all texts are ``und`` with score 0. Repeated rows come back as often as they went in.
    """
    texts = docs.select("doc_id", F.when(has_letter(), F.col("text")).alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            if not len(batch):
                continue
            scores = np.concatenate([shared.value.scores(s) for s in _sets_by_rows(batch.column(1))])
            best, known = scores.argmax(axis=1), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            value = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0)
            yield pa.record_batch([batch.column(0), pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(value, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predicted, f"doc_id {id_type}, lang_pred string, score double")
