"""From raw documents to packed training sequences.

Each stage takes all that the one before kept and is written before the next one reads it:
quality rules and the importance sample reject documents, one of each group of near duplicates
stays, passages of benchmark items are cut out, and what is left is packed.

A document without an id is kept or rejected like any other. Texts that share an id are judged
each; among near duplicates they are one document, of which one row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontaminate, fertility, importance, jaccard, jobs, packing
from feedlake.llm.tables import id_finder, read_table, stored

#: Column that names a row within a stage.
KEY = "stage_key"


def _text_key() -> Column:
    """Names a text with its id, which is what the rejecting stages judge."""
    return F.xxhash64("doc_id", "text", "lang")


def _document_key() -> Column:
    """Names a document by its id or, without one, by its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("no id")))


def _keyed(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("doc_id"), "text", "lang")


def _chosen(docs: DataFrame, judged: DataFrame, key: Column, one_each: bool = False) -> DataFrame:
    """The documents whose keys, the ``doc_id`` of ``judged``, have a row that is ``kept``; with ``one_each``, one row of each.

    Few texts are shuffled: a table of fixed size names the keys that may be rejected or repeated, and only their documents
    are looked up. The others stay where they are.
    """
    keys = stored(judged.groupBy(F.col("doc_id").alias(KEY)).agg(F.coalesce(F.bool_or("kept"), F.lit(False)).alias("kept"),
                                                                 F.count(F.lit(1)).alias("rows")), "judged_keys")
    rejected = keys.where("not kept")
    may_hold = id_finder((keys.where("not kept or rows > 1") if one_each else rejected).select(F.col(KEY).alias("id")))
    keyed, is_open = docs.withColumn(KEY, key), F.arrow_udf(may_hold, "boolean")(key)
    looked_up = keyed.where(is_open).join(rejected, KEY, "left_anti")
    if one_each:
        looked_up = looked_up.dropDuplicates([KEY])
    return keyed.where(~is_open).select(docs.columns).unionAll(looked_up.select(docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts of too few or too repetitive words, and those far outside their language's vocabulary measures.

    NULL and empty texts are rejected.
    """
    return _chosen(docs, fertility.quality_verdicts(_keyed(docs, _text_key())), _text_key())


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that do not read like those labelled good and not toxic; without such labels, none."""
    named = docs.select("doc_id", _text_key().alias(KEY))
    wanted = named.join(jobs.wanted_documents(spark, sf_dir), "doc_id", "left_semi").select(F.col(KEY).alias("doc_id"))
    return _chosen(docs, importance.resample(_keyed(docs, _text_key()), wanted), _text_key())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 hundredths of its five-word shingles."""
    groups = jaccard.jaccard_groups(_keyed(docs, _document_key()), size=5, percent=80)
    return _chosen(docs, groups.withColumn("kept", F.col("doc_id") == F.col("component_id")), _document_key(), one_each=True)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; ``n_chars``, if there, follows the text."""
    cut = decontaminate.cut_passages(docs, read_table(spark, sf_dir, "benchmark"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents, cut into pieces where too long, in sequences of 2048 tokens."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [("quality rules", quality_rules), ("quality classifier", quality_classifier), ("near duplicates", near_duplicates),
          ("benchmark decontamination", decontamination), ("best-fit packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of all kept documents in training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_").replace("-", "_"))
    return docs
