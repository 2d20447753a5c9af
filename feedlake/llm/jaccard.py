"""Groups of documents linked by the Jaccard similarity of their word shingles.

The documents form a sparse matrix with one row per document and one column per
shingle. Overlaps of rows are entries of the matrix's product with itself, taken in
blocks of columns that drop what cannot reach the bound:

1. Equal shingle sets become one row.
2. A quarter of the columns is enough to rule out every row that has too many of
   them alone.
3. For the remaining rows the columns are ordered rarest first. Two linked rows share
   one of the first ``n - ceil(t * n) + 1`` columns, so the product starts with these heads.
4. Each row is first compared with the one row it overlaps most among the heads; a large
   group of near copies is joined that way without listing its pairs.
5. Between different groups the product of the heads adds up each pair's overlap. Pairs whose
   overlap stays below what their sizes ask for, even if all columns to come were shared, go.
   For the others it is completed over the whole rows.

Every overlap that decides a link is exact, and no column or group is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import id_finder, stored
from feedlake.llm.words import SHORT_SLICE_BYTES, SPACED, find_words, ngram_hashes, text_slices, word_hashes
from feedlake.operators.geo import connected_components
from feedlake.session import ensure_checkpoint_dir

#: Columns below this hash, a quarter of all, rule out rows.
FIRST_COLUMNS = np.uint64(1 << 62)
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 8


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(column, SHORT_SLICE_BYTES):
        words = find_words(data, offsets, SPACED)
        hashes = word_hashes(words)
        shingles = ngram_hashes(hashes, size)
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            if last - first >= size:
                yield np.unique(shingles[first : last - size + 1])
            else:
                yield ngram_hashes(hashes[first:last], last - first)[: int(last > first)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.empty(0, dtype=np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat))


def _checksums(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums that tell sets apart."""
    return (int(shingles.sum(dtype=np.uint64)) - (1 << 63),
            int((shingles * shingles ^ (shingles >> np.uint64(7))).sum(dtype=np.uint64)) - (1 << 63))


def _summaries(size: int):
    """Per document: set size, two checksums of the set, and its entries in the first columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, sums, first = [], [], []
            for s in _sets(batch.column(1), size):
                count.append(len(s))
                sums.append(_checksums(s))
                first.append(s[: np.searchsorted(s, FIRST_COLUMNS)])
            yield pa.record_batch([batch.column(0), pa.array(count, pa.int64()), *[pa.array([pair[k] for pair in sums], pa.int64()) for k in (0, 1)],
                                   pa.array([len(f) for f in first], pa.int64()), _lists(first)],
                                  ["id", "n", "low", "high", "n_first", "first"])
    return run


def _lone_columns(summary: DataFrame) -> DataFrame:
    """How many of its first columns each set, named by its checksum ``low``, has alone."""
    entries = summary.select("low", F.explode("first").alias("shingle"))
    return (entries.groupBy("shingle").agg(F.min("low").alias("low"), F.max("low").alias("other")).where("low = other")
            .groupBy("low").agg(F.count(F.lit(1)).alias("lone")))


def _parity(shingles: np.ndarray) -> list[int]:
    """For each of a fixed number of bits, whether the set has an odd number of shingles there.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    odd = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _whole_sets(size: int, wanted):
    """The sets of the documents whose ids may be ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(wanted(batch.column(0)))
            sets = list(_sets(batch.column(1), size))
            sums = [_checksums(s) for s in sets]
            yield pa.record_batch([batch.column(0), *[pa.array([pair[k] for pair in sums], pa.int64()) for k in (0, 1)],
                                   _lists(sets),
                                   pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))], ["id", "low", "high", "shingles", "parity"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose overlap over all columns reaches the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between rows of ``sets`` that join the same groups as all links would."""
    allowed = F.floor((100 - percent) * F.size("shingles") / 100)
    entries = sets.select("node", F.size("shingles").alias("n"), allowed.alias("allowed"),
                          F.explode("shingles").alias("shingle"))
    frequency = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = entries.join(frequency, "shingle")
    # the rarest columns come first: those of one row alone use up the head of its order
    order = Window.partitionBy("node").orderBy("rows", "shingle")
    own = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("node"))
    heads = stored(shared.withColumn("own", own).withColumn("place", F.row_number().over(order))
                   .where("own + place <= allowed + 1")
                   .select("shingle", "node", "n", "own", (F.col("own") + F.col("place")).alias("at")), "jaccard_heads")

    # near copies often link with the text they were made from and not with each other: it has the fewest columns of its own
    pivots = heads.groupBy("shingle").agg(F.min(F.struct("own", F.xxhash64("node").alias("h"), F.col("node").alias("b"))).alias("p"))
    best = (heads.join(pivots, "shingle").select(F.col("node").alias("a"), F.col("p.b").alias("b")).where("a != b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
            .groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b")))
    first = stored(_confirmed(best, sets, percent), "jaccard_first_links")

    groups = connected_components(sets.select("node"), first)
    placed = stored(heads.join(groups, "node"), "jaccard_placed")
    main = (placed.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("shingle").agg(F.max_by("label", F.struct("rows", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
            .where("labels > 1").drop("labels"))
    parity = sets.select("node", *[F.col("parity")[k].alias(f"p{k}") for k in range(PARITY_WORDS)])
    open_rows = placed.join(main, "shingle").join(parity, "node")
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c != "shingle"])
    minor, others = side(open_rows.where("label != main"), "a"), side(open_rows, "b")
    # linked sets differ in at most this part of their shingles, and in at least as many as they have alone
    most = F.lit(100 - percent) * (F.col("a_n") + F.col("b_n"))
    differing = sum(F.bit_count(F.col(f"a_p{k}").bitwiseXOR(F.col(f"b_p{k}"))) for k in range(PARITY_WORDS))
    # a column gives each pair once: two rows outside its main group meet in both orders
    once = (F.col("b_label") == F.col("b_main")) | (F.col("a_node") < F.col("b_node"))
    in_order = F.col("a_node") < F.col("b_node")
    met = (minor.join(others, "shingle")
           .where((F.col("a_label") != F.col("b_label")) & once & ((100 + percent) * (F.col("a_own") + F.col("b_own")) <= most)
                  & ((100 + percent) * F.abs(F.col("a_n") - F.col("b_n")) <= most) & ((100 + percent) * differing <= most))
           .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"),
                   (F.col("a_n") + F.col("b_n")).alias("both"),
                   *[F.when(in_order, F.col(f"{x}_n") - F.col(f"{x}_at")).otherwise(F.col(f"{y}_n") - F.col(f"{y}_at")).alias(f"{x}_left")
                     for x, y in ("ab", "ba")]))
    # the columns after the last shared one of the heads can add no more than the shorter rest
    overlaps = met.groupBy("a", "b", "both").agg(F.count(F.lit(1)).alias("common"), F.min("a_left").alias("a_left"), F.min("b_left").alias("b_left"))
    rest = overlaps.where((100 + percent) * (F.col("common") + F.least("a_left", "b_left")) >= percent * F.col("both")).select("a", "b")
    return first.unionByName(_confirmed(rest, sets, percent))


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Words are separated by white space and compared without regard to the case of A-Z. A text
    of fewer than ``size`` words has its whole word sequence as its one shingle; a text without
    words, or NULL, has none and is its own group. Documents link when their sets have a Jaccard
    similarity of at least ``percent`` hundredths; groups are what links connect. Ids are whole
    numbers; repeated rows come back as often as they went in, and different texts with one id are
    one document's, so their groups are one. A row with a NULL id has a NULL group and takes no
    part. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    summary = stored(texts.mapInArrow(_summaries(size), "id long, n long, low long, high long, n_first long, first array<long>"),
                     "jaccard_summaries")
    members = summary.where("n > 0 and id is not null").select("id", "n", "low", "high", "n_first")
    # a node is a set, whatever ids its documents have
    classes = stored(members.groupBy("n", "low", "high", "n_first").agg(F.min("id").alias("head"))
                     .withColumn("node", F.monotonically_increasing_id()), "jaccard_classes")

    alone = F.coalesce("lone", F.lit(0)) <= F.floor((100 - percent) * F.col("n") / 100)
    candidates = stored(classes.join(_lone_columns(summary), "low", "left").where(alone)
                        .select(F.col("head").alias("id"), "low", "high", "node"), "jaccard_candidates")
    sets = stored(texts.mapInArrow(_whole_sets(size, id_finder(candidates)), "id long, low long, high long, shingles array<long>, parity array<long>")
                  .join(candidates, ["id", "low", "high"]).dropDuplicates(["node"]).select("node", "shingles", "parity"), "jaccard_sets")

    # an id with several different texts connects their sets
    repeated = members.groupBy("id").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("id")
    placed = members.join(repeated, "id", "left_semi").join(classes, ["n", "low", "high", "n_first"]).select("id", F.col("node").alias("a"))
    bridges = placed.join(placed.groupBy("id").agg(F.min("a").alias("b")), "id").select("a", "b").where("a != b").distinct()
    links = _links(sets, percent).unionByName(bridges)
    groups = connected_components(classes.select("node"), links)
    labelled = classes.join(groups, "node")
    smallest = labelled.groupBy("label").agg(F.min("head").alias("component"))
    found = labelled.join(smallest, "label").select("n", "low", "high", "component")
    return (summary.drop("first").join(found, ["n", "low", "high"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
