"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, text_or_empty, with_running_totals
from feedlake.session import ensure_checkpoint_dir

#: Messages per stretch in which the latest original of a passage is looked up.
STRETCH = 1_000
#: Size of a quotation found as a whole: more than any part of one has.
WHOLE = (1 << 31) - 1

_MARKS = r"^[ \t]*(?:>[ \t]?)+"


def _normal(text: Column) -> Column:
    """Case, white space and line breaks do not matter when a quotation is compared with its original."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """``message_id, passage, level, text``: runs of lines of one quote level, in order; level 0 is the message's own text."""
    line = F.col("line")
    lines = (messages.select("message_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("number", "line"))
             .select("message_id", "number", F.length(F.regexp_replace(
                 F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line")))
    order = Window.partitionBy("message_id").orderBy("number")
    change = F.coalesce((F.col("level") != F.lag("level").over(order)).cast("int"), F.lit(0))
    numbered = lines.withColumn("change", change).withColumn("passage", F.sum("change").over(order))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "line"))), lambda x: x["line"]), "\n")
    return numbered.groupBy("message_id", "passage", "level").agg(joined.alias("text"))


def _parts(text: Column) -> tuple[Column, Column, Column]:
    """The paragraphs, lines and sentences of a passage, as they are compared."""
    paragraphs = F.transform(F.split(text, r"\n\s*\n"), _normal)
    return paragraphs, F.transform(F.split(text, "\n"), _normal), F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?]) ")))


def _longest(texts: Column) -> Column:
    return F.array_max(F.transform(texts, lambda x: F.struct(F.length(x).alias("size"), x.alias("text"))))["text"]


def _latest_original(originals: DataFrame, quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``parent_id``, the latest earlier message whose own text has the quoted words.

    A passage that very many messages hold is looked up stretch by stretch, so no task needs all of them.
    """
    points = (originals.select("key", "message_id", F.col("message_id").alias("original"), F.lit(None).cast("int").alias("level"),
                               F.lit(None).cast("int").alias("size"))
              .unionByName(quotes.select("key", "message_id", F.lit(None).cast("long").alias("original"), "level", "size"))
              .withColumn("stretch", F.floor(F.col("message_id") / STRETCH)))
    before = Window.partitionBy("key", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    newest = points.groupBy("key", "stretch").agg(F.max("original").alias("newest"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select("key", "stretch", F.max("newest").over(earlier).alias("carried"))
    return (points.withColumn("near", F.max("original").over(before)).where("level is not null").join(carried, ["key", "stretch"])
            .select("message_id", "level", "size", F.coalesce("near", "carried").alias("parent_id")).where("parent_id is not null"))


def _first_messages(parents: DataFrame) -> DataFrame:
    """``message_id, first``: the message at the head of each reply's chain of parents.

    Every round doubles the distance looked up the chain, so a thread of a thousand replies takes ten. Only
    replies that have not reached the head take part in the next round.
    """
    climbing, settled = parents.select("message_id", F.col("parent_id").alias("first")), None
    while True:
        known = climbing if settled is None else settled.unionByName(climbing)
        above = known.select(F.col("message_id").alias("first"), F.col("first").alias("higher"))
        looked_up = climbing.join(above, "first", "left").select(
            "message_id", F.coalesce("higher", "first").alias("first"), F.col("higher").isNotNull().alias("moved")).checkpoint()
        arrived = looked_up.where("not moved").drop("moved")
        settled = arrived if settled is None else settled.unionByName(arrived)
        climbing = looked_up.where("moved").drop("moved")
        if climbing.isEmpty():
            return settled


def quoted_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id``, ``reply_order``, ``message_id``, ``parent_id`` and ``text`` without quotes.

    ``messages`` has ``message_id``, a number that grows with time, and ``text``. The parent is the original of
    the least nested quotation that is found; of several originals with the same words the latest before the
    reply counts. A quotation is found where it is a whole passage, paragraph, line or sentence of a message's own words;
    failing that, where its longest line or sentence is. A conversation is what parents connect; its id is its first message's. A message that quotes
    nothing known starts one. A NULL text is empty, and a text without own words can't be quoted. Messages with a NULL id
    are left out, repeated rows count once (of different texts with one id the least), and other columns are ignored.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    unique = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(
        F.min("text").alias("text"))
    parts = stored(passages(unique).withColumn("normal", _normal(F.col("text"))), "quotation_passages")
    worded = parts.where("normal != ''")
    paragraphs, lines, sentences = _parts(F.col("text"))
    own = (worded.where("level = 0").select("message_id", F.explode(F.concat(F.array("normal"), paragraphs, lines, sentences)).alias("part"))
           .where("part != ''").select(F.md5("part").alias("key"), "message_id").distinct())
    quotes = (worded.where("level > 0")
              .select("message_id", "level", "normal", F.explode(F.array("normal", _longest(lines), _longest(sentences))).alias("part"))
              .groupBy(F.md5("part").alias("key"), "message_id", "level")
              .agg(F.max(F.when(F.col("part") == F.col("normal"), WHOLE).otherwise(F.length("part"))).alias("size")))
    parents = stored(_latest_original(own, quotes).groupBy("message_id").agg(
        F.max_by("parent_id", F.struct(-F.col("level"), F.col("size"), F.col("parent_id"))).alias("parent_id")), "quotation_parents")

    written = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("passage", "text"))), lambda x: x["text"]), "\n")
    texts = parts.where("level = 0").groupBy("message_id").agg(written.alias("text"))
    placed = (unique.select("message_id").join(_first_messages(parents), "message_id", "left")
              .select("message_id", F.coalesce("first", "message_id").alias("conversation_id"))
              .join(parents, "message_id", "left").join(texts, "message_id", "left")
              .withColumn("text", text_or_empty()))
    ordered = with_running_totals(placed, ["conversation_id", "message_id"], {}, "quotation_order")
    starts = ordered.where("message_id = conversation_id").select("conversation_id", F.col("rows_before").alias("start"))
    return ordered.join(starts, "conversation_id").select(
        "conversation_id", (F.col("rows_before") - F.col("start")).alias("reply_order"), "message_id", "parent_id", "text")
