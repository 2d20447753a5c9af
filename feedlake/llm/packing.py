"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, with_running_totals
from feedlake.llm.tokens import ByteTokens, encoded, tokenizer_folder

#: Closes every document.
END_ID = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(capacity: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = ByteTokens(folder), np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), tokens)):
                ids += end
                total, start = len(ids) // 4, 0
                length = total % capacity or capacity
                for piece in range((total + capacity - 1) // capacity):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, length = start + length, capacity
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Kinds of sequences for so many pieces of each length: how many sequences, and ``(length, copies)`` in each.

    Pieces above a third of the capacity fit at most twice into a sequence: each, from the longest down, is
    matched with the longest that fits beside it. Shorter pieces, from the longest down, go where the least
    room would be left, and open a sequence only when none has room. Equal lengths are placed together, so the
    work depends on the number of different lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    gaps: list[int] = []

    def add(gap: int, sequences: int, content: list[tuple[int, int]]) -> None:
        if sequences:
            if gap not in room:
                room[gap] = []
                bisect.insort(gaps, gap)
            room[gap].append((sequences, content))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fit = bisect.bisect_right(large, capacity - longest)
        if not fit:
            add(capacity - longest, left[longest], [(longest, 1)])
            left[longest] = 0
        elif (partner := large[fit - 1]) == longest:
            pairs, single = divmod(left[longest], 2)
            add(capacity - 2 * longest, pairs, [(longest, 2)])
            left[longest] = single
            if single and fit > 1:
                partner = large[fit - 2]
                add(capacity - longest - partner, 1, [(longest, 1), (partner, 1)])
                left[longest], left[partner] = 0, left[partner] - 1
            elif single:
                add(capacity - longest, 1, [(longest, 1)])
                left[longest] = 0
        else:
            pairs = min(left[longest], left[partner])
            add(capacity - longest - partner, pairs, [(longest, 1), (partner, 1)])
            left[longest] -= pairs
            left[partner] -= pairs
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        waiting = left[length]
        while waiting:
            at = bisect.bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            sequences, content = room[gap].pop() if at < len(gaps) else (waiting, [])
            if at < len(gaps) and not room[gap]:
                del room[gap]
                gaps.pop(at)
            copies = gap // length
            full = min(sequences, waiting // copies)
            rest = waiting - full * copies if full < sequences else 0
            rest = min(rest, copies - 1)
            add(gap - copies * length, full, [*content, (length, copies)])
            if rest:
                add(gap - rest * length, 1, [*content, (length, rest)])
            if content:
                add(gap, sequences - full - (rest > 0), content)
            waiting -= full * copies + rest
    return [kind for kinds in room.values() for kind in kinds]


def _places(kinds: list[tuple[int, list[tuple[int, int]]]], counts: dict[int, int]) -> dict[str, np.ndarray]:
    """Where the pieces go when they stand sorted by length: one entry per kind and length."""
    following, place = {}, 0
    for length in sorted(counts):
        following[length] = place
        place += counts[length]
    rows, sequence = [], 0
    for sequences, content in kinds:
        offset = 0
        for length, copies in content:
            rows.append((following[length], sequence, offset, copies))
            following[length] += copies * sequences
            offset += length * copies
        sequence += sequences
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("row", "sequence", "offset", "copies"), columns))


def _assign(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = places.value
        for batch in batches:
            row, length = batch["rows_before"].to_numpy(), batch["length"].to_numpy()
            at = np.searchsorted(p["row"], row, side="right") - 1
            nth, slot = np.divmod(row - p["row"][at], p["copies"][at])
            yield pa.record_batch([*batch.columns[:5], pa.array(p["sequence"][at] + nth), pa.array(p["offset"][at] + slot * length)],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    A document is its byte-level BPE ids and one closing id; NULL is an empty text. Only longer ones are
    cut, into pieces of ``capacity``, of which the first may be shorter. The plan is made from the number
    of pieces of each length, at most ``capacity`` numbers; Spark then deals the pieces, sorted by length,
    to the planned places. Repeated rows are packed as often as they are there; a NULL id stays NULL. Other
    columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(capacity, tokenizer_folder(tokenizer_dir)), _PIECES), "packing_pieces")
    counts = dict(pieces.groupBy("length").count().collect())
    places = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts, capacity), counts))
    ordered = with_running_totals(pieces, ["length", "doc_id", "piece"], {}, "packing_order")
    return ordered.mapInArrow(_assign(places), f"{_PIECES}, sequence_id long, offset long")
