"""Fill-in-the-middle texts: a text is cut at two units and its middle moves to the end.

A unit is a word with the white space before it; white space at the end of a text is a unit of
its own. Cuts are found on the UTF-8 bytes, eight at a time: arithmetic on 64-bit words marks
every byte that ends a unit, the marks are counted per word, and a binary search in the running
counts gives the word that holds the wanted mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)


def _between(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """The top bit of every byte from ``low`` to ``high``, both below 128."""
    seven = words & ~_TOP
    return (seven + _EACH * np.uint64(128 - low)) & ~(seven + _EACH * np.uint64(127 - high)) & ~words & _TOP


class Marks:
    """Marked bytes of a run of 64-bit words, the last of which holds no mark."""

    def __init__(self, flags: np.ndarray):
        self.flags = flags
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(flags), dtype=np.int64)])

    def count_before(self, places: np.ndarray) -> np.ndarray:
        """Marks on bytes before each place."""
        lower = (np.uint64(1) << (places % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[places // 8] + np.bitwise_count(self.flags[places // 8] & lower)

    def place_after(self, numbers: np.ndarray) -> np.ndarray:
        """The place behind the mark of each number, counted from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        wanted = (numbers - self.before[word]).astype(np.uint64)
        up_to_byte = (self.flags[word] >> np.uint64(7)) * _EACH
        reached = ((up_to_byte | _TOP) - wanted * _EACH) & _TOP
        return word * 8 + 9 - np.bitwise_count(reached)


def unit_and_character_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks on the last byte of every unit and on the first byte of every character."""
    padded = np.zeros(len(data) // 8 * 8 + 16, dtype=np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    space = _between(words, 0x20, 0x20) | _between(words, 0x09, 0x0D)
    space_next = space >> np.uint64(8)
    space_next[:-1] |= space[1:] << np.uint64(56)
    ends = ~space & space_next & _TOP
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last // 8, np.uint64(0x80) << (last % 8 * 8).astype(np.uint64))
    continued = words & ~(words << np.uint64(1))
    return Marks(ends), Marks(~continued & _TOP)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns in: id, text, form and the two numbers that place the cuts."""
    for batch in batches:
        forms, draws = batch.column(2).to_pylist(), [batch.column(k).to_numpy() for k in (3, 4)]
        for first, data, offsets in text_slices(batch.column(1)):
            here = slice(first, first + len(offsets) - 1)
            ends, characters = unit_and_character_marks(data, offsets)
            before = ends.count_before(offsets)
            units = np.diff(before)
            cuts = np.sort([d[here] % (units + 1) for d in draws], axis=0)
            one, two = (np.where(c > 0, ends.place_after(np.maximum(before[:-1] + c, 1)), offsets[:-1]) for c in cuts)
            lengths = [characters.count_before(b) - characters.count_before(a) for a, b in ((offsets[:-1], one), (one, two))]
            raw, texts = data.tobytes(), []
            for form, a, b, c, d in zip(forms[here], offsets[:-1].tolist(), one.tolist(), two.tolist(), offsets[1:].tolist()):
                prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                if form == "psm":
                    texts.append(b"".join([b"<P>", prefix, b"<S>", suffix, b"<M>", middle]))
                elif form == "spm":
                    texts.append(b"".join([b"<S>", suffix, b"<P>", prefix, b"<M>", middle]))
                else:
                    texts.append(raw[a:d])
            plain = np.array([form == "plain" for form in forms[here]])
            yield pa.record_batch(
                [batch.column(0)[here], pa.array(units, pa.int64()), batch.column(2)[here],
                 *[pa.array(n.astype(np.int64), pa.int64(), mask=plain) for n in lengths], pa.array(texts, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the text ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these with the suffix
    first (``spm``: suffix, prefix, middle), the others as ``psm``. A document's form and cuts
    follow from ``seed`` and its id alone, so repeated rows give equal outputs; a NULL id counts
    as an empty one. Empty or NULL texts, and texts that hold a marker already, stay ``plain``:
    unchanged, with NULL lengths. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), draw[0].alias("one"), draw[1].alias("two"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearranged, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(form: str = "form", output: str = "output") -> Column:
    """The text that an output was made from."""
    part = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
