"""How far the vocabulary of each source lies from that of other sources and of its whole language.

Only terms that enough documents of a language use are compared. They are found without ever
counting all terms whole: first the terms' leading eight bytes are counted, then eight bytes
more, and so on. A beginning that too few documents hold is dropped with everything that
continues it, so rare terms cost eight bytes at most. Terms that end within a level's bytes are
complete there; the search ends when no beginning that is common enough goes on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, text_or_empty
from feedlake.llm.words import find_words, mix, text_slices

#: Bytes that terms are extended by from level to level.
STEP = 8
#: Counts that a task gathers before it sends them on.
GATHERED = 1_000_000
#: Places of the table that tells which beginnings go on: this many for each of them, up to MOST_PLACES (32 MB).
PLACES_EACH, MOST_PLACES = 16, 1 << 28
#: Terms compared at a time between all sources of a language.
BLOCK_TERMS = 4096

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _places(lang: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Where beginnings, given as rows of 64-bit words, stand in a table of ``size`` places."""
    total = lang.astype(np.uint64)
    for column in words.T:
        total = mix(total + column)
    return (total % np.uint64(size)).astype(np.int64)


def _lang_code(lang: str) -> int:
    return zlib.crc32(lang.encode())


def _beginnings(words, level: int) -> np.ndarray:
    """The terms' bytes up to the level as 64-bit words, zero after a term's end."""
    padded = np.zeros(len(words.data) + STEP * level, dtype=np.uint8)
    padded[: len(words.data)] = _FOLD[words.data]
    width = STEP * level
    bytes_of = np.lib.stride_tricks.sliding_window_view(padded, width)[words.starts]
    bytes_of[np.arange(width) >= (words.ends - words.starts)[:, None]] = 0
    return bytes_of.view(">u8").astype(np.uint64)


def _grouped(table: pa.Table, keys: list[str]) -> pa.Table:
    summed = table.group_by(keys, use_threads=False).aggregate([("docs", "sum"), ("count", "sum")])
    return summed.rename_columns([name.removesuffix("_sum") for name in summed.column_names])


def _counted(level: int, going_on):
    """Counts of beginnings by language and source; ``going_on`` tells those of the level before that are common enough."""
    names = [f"w{k}" for k in range(level)]

    def sent(table: pa.Table, groups: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        group = table["group"].to_numpy()
        words = np.stack([table[name].to_numpy() for name in names], axis=1).astype(">u8")
        langs, sources = (np.array(column, dtype=object)[group] for column in zip(*groups))
        out = pa.table({"lang": pa.array(langs, pa.string()), "source": pa.array(sources, pa.string()), "goes_on": table["goes_on"],
                        "term": pa.array(words.view(f"S{STEP * level}")[:, 0].tolist(), pa.binary()),
                        "docs": table["docs"], "count": table["count"]})
        yield from out.combine_chunks().to_batches(max_chunksize=100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], int] = {}
        parts, rows = [], 0
        for batch in batches:
            group = np.array([known.setdefault(key, len(known)) for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())])
            codes = np.array([_lang_code(lang) for lang, _ in known], dtype=np.uint64)
            for first, data, offsets in text_slices(batch.column(2)):
                found = find_words(data, offsets, _LETTERS)
                long = found.ends - found.starts > STEP * (level - 1)
                found.starts, found.ends, found.text = found.starts[long], found.ends[long], found.text[long] + first
                words = _beginnings(found, level)
                if going_on is not None:
                    place = _places(codes[group[found.text]], words[:, :-1], len(going_on.value) * 8)
                    keep = (going_on.value[place // 8] >> (place % 8).astype(np.uint8)) & 1 == 1
                    found.starts, found.ends, found.text, words = found.starts[keep], found.ends[keep], found.text[keep], words[keep]
                one = np.ones(len(words), dtype=np.int64)
                each = pa.table({"text": found.text, "goes_on": found.ends - found.starts > STEP * level, "docs": one, "count": one,
                                 **{name: words[:, k] for k, name in enumerate(names)}})
                each = _grouped(each, ["text", "goes_on", *names])
                each = each.set_column(each.column_names.index("docs"), "docs", pa.array(np.ones(len(each), dtype=np.int64)))
                each = each.append_column("group", pa.array(group[each["text"].to_numpy()], pa.int64()))
                parts.append(_grouped(each, ["group", "goes_on", *names]))
                rows += len(parts[-1])
                if rows > GATHERED:
                    parts = [_grouped(pa.concat_tables(parts), ["group", "goes_on", *names])]
                    rows = len(parts[0])
                    if rows > GATHERED // 2:
                        yield from sent(parts[0], list(known))
                        parts, rows = [], 0
        if rows:
            yield from sent(_grouped(pa.concat_tables(parts), ["group", "goes_on", *names]), list(known))
    return run


def _going_on(common: DataFrame, level: int, number: int) -> np.ndarray:
    """One bit per place, set where a common beginning that goes on stands.

    The table's size follows their number up to a fixed bound. A rare beginning that shares a
    place is counted once more and then dropped, as the count that decides is exact.
    """
    size = min(MOST_PLACES, max(1 << 16, 1 << (PLACES_EACH * number).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([_lang_code(lang) for lang in batch.column(0).to_pylist()], dtype=np.uint64)
            words = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">u8").astype(np.uint64).reshape(-1, level)
            place = _places(lang, words, size)
            yield pa.record_batch([pa.array(place // 64), pa.array(np.int64(1) << place % 64)], ["word", "bit"])
    found = (common.select("lang", "term").mapInArrow(run, "word long, bit long").groupBy("word")
             .agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(size // 64, dtype="<i8")
    table[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: lang, source, term and ``count``, its occurrences there.

    ``docs`` holds lang, source and text without NULLs. Terms are runs of ASCII letters and of
    characters beyond ASCII, with A-Z as a-z. Every row is a document.
    """
    spark = docs.sparkSession
    keys = ["lang", "goes_on", "term"]
    complete, going_on, level = [], None, 1
    while True:
        counted = stored(docs.select("lang", "source", "text").mapInArrow(
            _counted(level, going_on), "lang string, source string, goes_on boolean, term binary, docs long, count long")
            .groupBy("source", *keys).agg(F.sum("docs").alias("docs"), F.sum("count").alias("count")), f"terms_{level}")
        common = stored(counted.groupBy(*keys).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"),
                        f"common_terms_{level}")
        complete.append(counted.join(common.where("not goes_on"), keys, "left_semi")
                        .select("lang", "source", F.col("term").cast("string").alias("term"), "count"))
        open_terms = common.where("goes_on")
        number = open_terms.count()
        if not number:
            break
        going_on = spark.sparkContext.broadcast(_going_on(open_terms, level, number))
        level += 1
    whole = complete[0]
    for part in complete[1:]:
        whole = whole.unionByName(part)
    return stored(whole, "kept_terms")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among a group's terms in billionths, from 1 up, without rounding errors. Of no terms, any share."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    return F.call_function("div", above, F.greatest(total + 5 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _distances(table: pa.Table) -> pa.Table:
    """Sums of absolute differences between all sources over one block of terms of one language.

    A row without a term gives a source's share of the terms that it does not use.
    """
    source, term = (table[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
    row, column = (a.indices.fill_null(-1).to_numpy(zero_copy_only=False) for a in (source, term))
    share, names = table["share"].to_numpy(), source.dictionary
    shares = np.zeros((len(names), len(term.dictionary)), dtype=np.int64)
    shares[row[column < 0]] = share[column < 0][:, None]
    shares[row[column >= 0], column[column >= 0]] = share[column >= 0]
    sums = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    first, second = np.divmod(np.arange(len(names) ** 2), len(names))
    other = first != second
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * int(other.sum()), pa.string()), "source": names.take(first[other]),
                     "item": names.take(second[other]), "value": sums[other]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns lang, source, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` gives the
    distance to every other source of the language: the absolute differences of the terms'
    shares, summed over all common terms, 0 if there are none. Part ``term`` gives the
    ``top_terms`` terms that the source uses more than the language as a whole, by how much.
    Shares are in billionths, with 5 added to every count. Ranks start at 1, equal values follow
    their items' bytes. NULL in text, lang or source counts as empty text; repeated rows are
    documents of their own; a source whose texts hold no term has its distances too. Other
    columns are ignored.
    """
    docs = docs.select(*[text_or_empty(c).alias(c) for c in ("lang", "source", "text")])
    terms = common_terms(docs, min_docs)
    in_lang = terms.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("long")
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")]), "term_groups")
    shares = terms.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = F.col("share") - _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    marking = (shares.join(in_lang, ["lang", "term"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
               .where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))

    blocks = (groups.agg(F.max("terms")).first()[0] or 0) // BLOCK_TERMS + 1
    unused = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(zero, F.col("total"), F.col("terms")).alias("share"),
                           F.explode(F.sequence(zero, F.lit(blocks - 1).cast("long"))).alias("block"))
    placed = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    pairs = (placed.unionByName(unused).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))
    return pairs.unionByName(marking)
