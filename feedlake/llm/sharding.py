"""Cut a collection into contiguous shards of equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import text_or_empty, with_running_totals


def balanced_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    In the order of ids the documents are cut at equal sums of bytes, so every shard is one stretch of ids and
    shards differ by about one document's size. ``size`` is the text's UTF-8 bytes plus 1, with none for
    NULL. ``slot`` numbers a shard's documents from 0. NULL ids come first; repeated rows keep one place each.
    A document goes to the shard that holds the middle of its bytes, so one longer than a shard may leave
    others empty. Other columns are ignored; an empty table gives no rows.
    """
    sized = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text_or_empty(text_column)) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text_or_empty(text_column), "UTF-8")).alias("text_crc32"))
    placed = with_running_totals(sized, ["doc_id", "text_crc32"], {"bytes": "size"}, "shard_order")
    # the middle of the document as a share of all bytes, in whole numbers
    cut = placed.withColumn("shard", F.expr(f"int((2 * bytes_before + size) * {shards} div (2 * bytes_total))"))
    firsts = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))
