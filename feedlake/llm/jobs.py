"""The text operators as jobs over a folder of tables: each takes ``(spark, base_dir)`` and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import (
    decontaminate, divergence, fertility, importance, infilling, jaccard, language, lengths, licenses, maxent, packing, sharding,
)
from feedlake.llm.tables import read_table


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen contiguous shards of equal bytes. Sizes decide, so no shard takes rows over when one more is added."""
    placed = sharding.balanced_shards(read_table(spark, base_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token totals, quantiles and truncated totals for every context limit."""
    return lengths.context_limits(lengths.length_histogram(read_table(spark, base_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 hundredths of their four-word shingles."""
    return jaccard.jaccard_groups(read_table(spark, base_dir, "documents"), size=4, percent=85)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), capacity=2048)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of which benchmark items, and how many of their words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, base_dir, "benchmark"), window=10)
    return (found.select("doc_id", F.col("passages.n_words").alias("n_words"), decontaminate.hit_words().alias("n_hit"),
                         F.size("passages.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents read like those labelled good and not toxic."""
    return importance.resample(read_table(spark, base_dir, "documents"), wanted_documents(spark, base_dir))


def wanted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in the documents, with how their wording differs from the known ones."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by checksum of the id, is kept from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return maxent.language_scores(read_table(spark, base_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, vocabulary measures and verdict of the quality rules for every document."""
    judged = fertility.quality_verdicts(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         *fertility.MEASURES)


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents become fill-in-the-middle texts, where they are cut, and checksums of the new and the restored texts."""
    made = infilling.fill_in_middle(read_table(spark, base_dir, "documents"), seed=42)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored_text(), 256).alias("restored_sha256"))


def source_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the other sources of its language, and the terms that mark it."""
    return divergence.source_divergence(read_table(spark, base_dir, "documents"), min_docs=30, top_terms=50)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by checksum of the id, is kept from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.predict_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
