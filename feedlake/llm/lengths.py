"""Exact token counts of a collection, and what any context limit would keep of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import with_running_totals
from feedlake.llm.tokens import ByteTokens, encoded, tokenizer_folder


def _lengths(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(folder)
        for batch in batches:
            yield pa.record_batch([pa.array([len(ids) // 4 for ids in encoded(batch.column(0), tokens)], pa.int64())],
                                  ["length"])
    return run


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """``length, documents``: how many documents have each number of byte-level BPE tokens. NULL counts as empty."""
    texts = docs.select(F.col(text_column).alias("text"))
    return (texts.mapInArrow(_lengths(tokenizer_folder(tokenizer_dir)), "length long")
            .groupBy("length").agg(F.count(F.lit(1)).alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``longer`` documents and ``longer_tokens`` in them exceed the limit; ``share_within`` of the documents do
    not, so the least limit whose share reaches q is the exact q-quantile of the lengths; ``kept_tokens`` stay when
    every document is cut to the limit, of ``total_tokens`` in all. A limit between two rows is answered from the
    row below it: every further token of limit keeps ``longer`` more tokens. An empty histogram gives no rows.
    """
    weighed = histogram.withColumn("tokens", F.col("length") * F.col("documents"))
    running = with_running_totals(weighed, ["length"], {"docs": "documents", "tokens_sum": "tokens"}, "length_totals")
    longer = F.col("docs_total") - F.col("docs_before") - F.col("documents")
    longer_tokens = F.col("tokens_sum_total") - F.col("tokens_sum_before") - F.col("tokens")
    return running.select(
        F.col("length").alias("context_limit"), "documents", longer.alias("longer"), longer_tokens.alias("longer_tokens"),
        (1 - longer / F.col("docs_total")).alias("share_within"),
        (F.col("tokens_sum_total") - longer_tokens + longer * F.col("length")).alias("kept_tokens"),
        F.col("tokens_sum_total").alias("total_tokens"))
