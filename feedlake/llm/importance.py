"""Choose documents that read like a target collection by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import SLICES, summed
from feedlake.llm.tables import stored, with_running_totals
from feedlake.llm.words import SHORT_SLICE_BYTES, SPACED, find_words, ngram_hashes, text_slices, word_hashes

#: Hash buckets of the two generative models.
BUCKETS = 1 << 19
#: Labelled target documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 50_000
#: Share of labelled target documents, held out from the fit, that may fall below the cut.
TARGET_LOSS = 0.02
#: Standard deviations by which the number of target texts with an n-gram differs from the expected one where it counts in full.
CLEAR = 3.0
#: Power of the models' mean ratio for one n-gram that a text of any length is weighed by.
POWER = 20


def _features(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every n-gram of whole texts."""
    for first, data, offsets in text_slices(column, SHORT_SLICE_BYTES):
        words = find_words(data, offsets, SPACED)
        grams = ngram_hashes(word_hashes(words), size)
        inside = words.text[: len(grams)] == words.text[size - 1 :]
        yield words.text[: len(grams)][inside] + first, (grams[inside] % np.uint64(BUCKETS)).astype(np.int64)


def _once(row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once per row."""
    return np.divmod(np.unique(row * BUCKETS + bucket), BUCKETS)


def _counts(size: int, targets):
    """For every bucket its n-grams in all and in target texts, then the texts that hold it; last the numbers of texts."""
    def compute(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts, texts = np.zeros((4, BUCKETS)), np.zeros(SLICES)
        for batch in batches:
            is_target = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), targets.value)
            texts[:2] += batch.num_rows, is_target.sum()
            for row, bucket in _features(batch.column(1), size):
                for k, (rows, buckets) in enumerate([(row, bucket), _once(row, bucket)]):
                    counts[2 * k] += np.bincount(buckets, minlength=BUCKETS)
                    counts[2 * k + 1] += np.bincount(buckets[is_target[rows]], minlength=BUCKETS)
        return np.append(counts, texts)
    return compute


def _log_ratios(everything: np.ndarray, target: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of each bucket's count in the target to the one expected if it read like everything, and which are clear."""
    expected = everything * share
    # one more of each keeps rare n-grams neutral
    return np.log((target + 1) / (expected + 1)), np.abs(target - expected) > CLEAR * np.sqrt(expected + 1)


def _weights(size: int, ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each, clear = ratios.value
        for batch in batches:
            weight = np.zeros(batch.num_rows)
            for row, bucket in _features(batch.column(1), size):
                total, grams = [np.bincount(row, weights=w, minlength=batch.num_rows) for w in (each[bucket], None)]
                weight += POWER * total / np.maximum(grams, 1)
                rows, buckets = _once(row, bucket)
                weight += np.minimum(0, np.bincount(rows, weights=clear[buckets], minlength=batch.num_rows))
            yield pa.record_batch([batch.column(0), pa.array(weight)], ["doc_id", "log_weight"])
    return run


def resample(docs: DataFrame, targets: DataFrame, keep: int | None = None, size: int = 1, seed: int = 11,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with ``log_weight``, its ``sample_key`` and whether it is ``kept``.

    ``targets`` holds the ids (``doc_id``) of documents known to be wanted. Two models of hashed n-grams are
    counted, one of the target texts and one of all texts. A document's weight is the mean log ratio of its n-grams, taken
    ``POWER`` times whatever its length, and, where it is negative, the sum of the log ratios of the different n-grams that clearly
    more or fewer target texts hold than expected: a few insults weigh in a long text too, and ordinary words of a long one do not add up. Adding Gumbel noise to the weights and keeping the ``keep`` largest sums draws documents
    without replacement in proportion to their weights. The noise depends on id and ``seed`` alone. Half of the
    targets, ``TARGET_DOCUMENTS`` at most, fit the model. Without ``keep``, as many documents are kept as have at
    least the weight that all but ``TARGET_LOSS`` of the other half reach; with no targets, all.

    A NULL or empty text has weight 0. Repeated rows are drawn each; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    side = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2))
    known = targets.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    fitted = known.where(side == 0).orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS).toPandas()["doc_id"].to_numpy(np.int64)
    context = docs.sparkSession.sparkContext
    counts = summed(texts, _counts(size, context.broadcast(fitted)), 4 * BUCKETS + SLICES)
    (grams, target_grams, holding, target_holding), (number, target_number) = counts[:-SLICES].reshape(4, BUCKETS), counts[-SLICES:][:2]
    each, _ = _log_ratios(grams, target_grams, target_grams.sum() / max(1.0, grams.sum()))
    by_text, clear = _log_ratios(holding, target_holding, target_number / max(1.0, number))
    ratios = context.broadcast((each, np.where(clear, by_text, 0.0)))

    noise = -F.log(-F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    weighed = stored(texts.mapInArrow(_weights(size, ratios), "doc_id long, log_weight double")
                     .withColumn("sample_key", F.col("log_weight") + noise), "importance_weights")
    if keep is None:
        cut = (weighed.join(known.where(side == 1), "doc_id", "left_semi")
               .agg(F.percentile_approx("log_weight", TARGET_LOSS)).first()[0])
        keep = weighed.where(F.col("log_weight") >= (float("-inf") if cut is None else cut)).count()
    ranked = with_running_totals(weighed.withColumn("rank_key", -F.col("sample_key")), ["rank_key", "doc_id"], {}, "importance_order")
    return ranked.select("doc_id", "log_weight", "sample_key", (F.col("rows_before") < keep).alias("kept"))
