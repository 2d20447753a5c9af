"""Score texts with a hashed maximum-entropy language model.

A word's probability has three factors: a softmax over classes of words, a softmax over the slots of its class, and
its share of its slot by counts of the training texts. The most frequent words have a slot each, in classes of similar
frequency; the others share classes by their last letters and slots by hash. Both softmaxes start from the counted
shares and add weights of the word before, the word before that (a skip feature) and both together, hashed to the rows
of two tables. Gradient steps train these weights: every task runs over its own texts, and the tasks' tables are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import SLICES, summed
from feedlake.llm.tables import stored
from feedlake.llm.words import SPACED, Words, find_words, mix, text_slices, word_hashes

CLASSES = 32
SLOTS = 32
#: Words with a slot of their own; the first of them is a text's end.
NAMED = CLASSES // 2 * SLOTS
SUFFIX_CLASSES = CLASSES - NAMED // SLOTS
#: Rows of a weight table for each square root of the training tokens, and the least and most rows. Every task holds the
#: tables, so they grow slower than the texts and stay below 40 MB.
ROWS_PER_ROOT = 2
LEAST_ROWS, MOST_ROWS = 1 << 14, 1 << 17
#: Words whose counts go to every task, at most; the counts of the others are joined.
FREQUENT = 1 << 19
#: Added to the count of every word, and for one unseen word.
SMOOTHING = 0.1
#: Parts of the training texts, after each of which the tasks' weights are averaged.
ROUNDS = 2
BATCH = 2048
RATE = 0.6
#: Greatest size of a weight.
LIMIT = 20.0

END = np.uint64(0xE0D)
START = np.uint64(0x57A)


@dataclass
class Counts:
    """Frequent words by hash with their counts, the words with own slots, and the counted weight of each class's slots."""

    words: np.ndarray
    counts: np.ndarray
    top: np.ndarray
    mass: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of the tokens; 0 where a token is not among the frequent words."""
        if not len(self.words):
            return np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], 0)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, each closed by an end; the slot that each has if it is rare; the text of each."""
    texts = len(words.offsets) - 1
    at = np.arange(len(words.starts)) + words.text
    tokens = np.full(len(at) + texts, END, dtype=np.uint64)
    tokens[at] = word_hashes(words)
    last = words.data[words.ends - 1].astype(np.int64) | 32
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)].astype(np.int64) | 32, 0)
    shared = np.zeros(len(tokens), dtype=np.int64)
    shared[at] = NAMED + (last * 31 + before * 7) % SUFFIX_CLASSES * SLOTS + (tokens[at] % np.uint64(SLOTS)).astype(np.int64)
    return tokens, shared, np.repeat(np.arange(texts), np.diff(words.bounds) + 1)


def _slots(tokens: np.ndarray, shared: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Slot of each token, numbered over all classes."""
    order = np.argsort(top)
    at = np.minimum(np.searchsorted(top[order], tokens), len(top) - 1)
    return np.where(top[order][at] == tokens, order[at], shared)


def _context(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Features of each token's context: the word before, the word before that, and both."""
    one = np.append(START, tokens[:-1])
    two = np.append(np.array([START, START]), tokens[:-2])[: len(tokens)]
    first = np.append(True, text[1:] != text[:-1])
    one[first] = START
    two[first | np.append(True, first[:-1])] = START
    return mix(np.stack([one + np.uint64(1), two * np.uint64(3) + np.uint64(2), mix(one) + two * np.uint64(5)]))


def _levels(mass: np.ndarray, context: np.ndarray, slots: np.ndarray, rows: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both softmaxes: table rows of each token's features, log shares by counts alone, and the right outcome."""
    own, slot = np.divmod(slots, SLOTS)
    by_class = mass.reshape(CLASSES, SLOTS)
    inside = mix(context + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    size = np.uint64(rows)
    return [((context % size).astype(np.int64), np.log(by_class.sum(axis=1) / mass.sum()).astype(np.float32), own),
            ((inside % size).astype(np.int64), np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32)[own], slot)]


def _shares(table: np.ndarray, rows: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Probability of each outcome in each context. Weights are at most LIMIT, so the exponentials stay finite."""
    scores = counted + table.take(rows[0], axis=0)
    for more in rows[1:]:
        scores += table.take(more, axis=0)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], dtype=scores.dtype))[:, None]
    return scores


def _step(table: np.ndarray, squares: np.ndarray, seen: np.ndarray, rows: np.ndarray, counted: np.ndarray, goal: np.ndarray) -> None:
    """One gradient step on the weights of the features that occur, each feature at its own rate."""
    miss = -_shares(table, rows, counted)
    miss[np.arange(len(goal)), goal] += 1
    flat = rows.reshape(-1)
    order = np.argsort(flat)
    ordered = flat[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    times, own = np.diff(np.append(first, len(flat))), ordered[first]
    slope = miss.take(order[first] % len(goal), axis=0)
    # Most features occur once in a batch; only the others need a sum.
    several = times > 1
    if several.any():
        each = order[np.repeat(several, times)] % len(goal)
        slope[several] = np.add.reduceat(miss.take(each, axis=0), np.cumsum(times[several]) - times[several], axis=0)
    squares[own] += np.einsum("ij,ij->i", slope, slope)
    slope *= (RATE / np.sqrt(squares[own]))[:, None]
    slope += table.take(own, axis=0)
    table[own] = np.clip(slope, -LIMIT, LIMIT, out=slope)
    seen[own] += times


def _train(counts, model):
    """A task's gradient steps over its texts. Gives its weights times how often it saw their features, and these numbers."""
    def compute(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        known, (tables, before) = counts.value, model.value
        tables, rows = tables.copy(), tables.shape[1]
        squares = (before + 0.1).astype(np.float32)
        seen = np.zeros((2, rows), dtype=np.float32)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                tokens, shared, text = _tokens(find_words(data, offsets, SPACED))
                slots, context = _slots(tokens, shared, known.top), _context(tokens, text)
                for a in range(0, len(tokens), BATCH):
                    for k, level in enumerate(_levels(known.mass, context[:, a : a + BATCH], slots[a : a + BATCH], rows)):
                        _step(tables[k], squares[k], seen[k], *level)
        return np.append((tables * seen[:, :, None]).reshape(-1), seen)
    return compute


def _weights(training: DataFrame, counts, tokens: int) -> np.ndarray:
    """Both weight tables. A feature's weights are averaged over the tasks by how often each of them saw it."""
    context = training.sparkSession.sparkContext
    rows = min(MOST_ROWS, max(LEAST_ROWS, 1 << int(ROWS_PER_ROOT * tokens ** 0.5).bit_length()))
    tables, seen = np.zeros((2, rows, SLOTS), dtype=np.float32), np.zeros((2, rows), dtype=np.float32)
    for number in range(ROUNDS):
        part = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        model = context.broadcast((tables, seen))
        total = summed(part, _train(counts, model), 2 * rows * (SLOTS + 1))
        model.destroy()
        weighted, now = total[: tables.size].reshape(tables.shape), total[tables.size :].reshape(seen.shape)
        tables = np.where(now[:, :, None] > 0, weighted / np.maximum(now, 1)[:, :, None], tables).astype(np.float32)
        seen = (seen + now).astype(np.float32)
    return tables


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            tokens, shared, _ = _tokens(find_words(data, offsets, SPACED))
            found, first, times = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(shared[first], pa.int32()), pa.array(times, pa.int64())],
                                  ["word", "slot", "count"])


def _score(counts, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tables = counts.value, weights.value
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                tokens, shared, text = _tokens(find_words(data, offsets, SPACED))
                slots, context, texts = _slots(tokens, shared, known.top), _context(tokens, text), len(offsets) - 1
                share = np.zeros(len(tokens))
                for a in range(0, len(tokens), BATCH):
                    for table, (rows, counted, goal) in zip(
                            tables, _levels(known.mass, context[:, a : a + BATCH], slots[a : a + BATCH], tables.shape[1])):
                        share[a : a + BATCH] += np.log10(_shares(table, rows, counted)[np.arange(len(goal)), goal])
                share -= np.log10(known.mass[slots])
                count = known.find(tokens)
                frequent = count > 0
                rest = tokens[~frequent].view(np.int64)
                bounds = np.append(0, np.cumsum(np.bincount(text[~frequent], minlength=texts)))
                def per_text(values: np.ndarray) -> pa.Array:
                    return pa.array(np.bincount(text, weights=values, minlength=texts), pa.float64())
                own = batch.slice(first, texts)
                yield pa.record_batch(
                    [own.column(0), own.column(1), pa.array(np.bincount(text, minlength=texts), pa.int64()),
                     pa.array(np.bincount(text[frequent], minlength=texts), pa.int64()), per_text(share),
                     per_text(np.where(frequent, np.log10(count + SMOOTHING), 0)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rest))],
                    ["doc_id", "held_out", "n_tokens", "frequent", "context", "counted", "rest"])
    return run


def _word_counts(vocabulary: DataFrame) -> Counts:
    """The frequent words: all from the least count on that keeps them within FREQUENT."""
    level = F.floor(4 * F.log2("count")).cast("int")
    least, total = 1 << 62, 0
    for number, words in sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += words
        if total > FREQUENT:
            break
        least = int(np.ceil(2 ** (number / 4) - 1e-9))
    frequent = vocabulary.where(F.col("count") >= least).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    counts, slots = frequent["count"].to_numpy(np.int64), frequent["slot"].to_numpy(np.int64)
    best = [k for k in np.lexsort((words, -counts))[:NAMED] if words[k] != END][: NAMED - 1]
    mass = np.full(CLASSES * SLOTS, SMOOTHING)
    for slot, number, words_in in vocabulary.groupBy("slot").agg(F.sum("count"), F.count(F.lit(1))).collect():
        mass[slot] += number + SMOOTHING * (words_in - (slot == 0))
    for k, word in enumerate(best, 1):
        mass[k] = counts[word] + SMOOTHING
        mass[slots[word]] -= counts[word] + SMOOTHING
    order = np.argsort(words)
    return Counts(words[order], counts[order], np.append(END, words[best]), np.maximum(mass, SMOOTHING))


def language_scores(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its log10 probability (``score``) and that of a plain word-count model (``base_score``).

    Both learn from the documents for which the column expression ``held_out`` is not true, and both give a whole text
    including its end. ``n_tokens`` counts words and the end, ``n_known`` those seen in training, ``train_tokens`` all
    tokens of training. A-Z are taken as a-z. A NULL text is empty: its end is scored. Repeated rows are scored each;
    other columns are ignored. With no training text every word is equally unseen.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_column).alias("text"))
    training = texts.where(~F.col("held_out")).select("text")
    vocabulary = stored(training.mapInArrow(_count_words, "word long, slot int, count long").groupBy("word")
                        .agg(F.min("slot").alias("slot"), F.sum("count").alias("count")), "maxent_vocabulary")
    tokens, different = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    known = _word_counts(vocabulary)
    counts = context.broadcast(known)
    weights = context.broadcast(_weights(training, counts, tokens))

    scored = stored(texts.mapInArrow(_score(counts, weights), "doc_id long, held_out boolean, n_tokens long, frequent long, "
                                     "context double, counted double, rest array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "maxent_scores")
    least = int(known.counts.min()) if len(known.counts) else 1 << 62
    rare = vocabulary.where(F.col("count") < least).select("word", "count")
    rest = (scored.select("row", F.explode("rest").alias("word")).join(rare, "word", "left")
            .groupBy("row").agg(F.count("count").alias("rare"),
                                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_counted")))
    whole = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    everything = float(np.log10(tokens + SMOOTHING * (different + 1)))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (whole - F.col("n_tokens") * everything).alias("base_score"),
        (whole + F.col("context")).alias("score"))
