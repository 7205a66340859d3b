"""Conversations from messages that quote each other.

Mail and forum archives often lack reply references, but replies quote what
they answer.  Each message is split into passages: neighbouring lines with the
same number of ``>`` marks, up to a blank line.  Passages are compared by a hash
of their words, so marks, line breaks and letter case don't matter.  The first
message that holds a passage as its own text is its original.  A message answers
the original of its least nested quote; these replies connect messages to
conversations, from which the quotes are then removed.

Short passages such as "Yes, please" are said again and again.  They only count
among messages that are known to belong together, mean the latest message that
said so, and yield to longer passages quoted at the same level.

Replies often cut a paragraph into pieces and answer each below it.  So the long
lines and sentences of a passage are compared too, and a quote finds its original
if they share one.  Whole passages go before such parts.

Everything is DataFrame operations.  Originals are reduced to one row per
passage before the join, so a greeting found in every message links no pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.texts import free_name
from civitas.operators.graph import edge_components
from civitas.session import work_dir

MARKS = r"^(?:[ \t]*>)+"
#: The line that mail programs put before a quote.
ATTRIBUTION = r"^(?:On|Am|Le|El) .*(?:wrote|schrieb|écrit|escribió)\s*:\s*$"
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"

#: Passages with fewer characters are short.
SHORT_CHARS = 20


def own_text(text: Column) -> Column:
    """The text without quoted lines, attributions and outer white space."""
    lines = F.filter(F.split(text, "\r?\n"), lambda x: ~x.rlike(MARKS) & ~x.rlike(ATTRIBUTION))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame, keys: Sequence[str], text: str, min_chars: int) -> DataFrame:
    """Passages and their long lines and sentences: ``keys``, quote ``level`` (0 is
    own text), ``whole`` (a passage, not a part), ``long`` and ``hash``.

    Passages whose words take up fewer than ``min_chars`` characters are left out.
    """
    marks = F.regexp_extract("line", MARKS, 0)
    lines = messages.select(*keys, F.posexplode(F.split(text, "\r?\n")).alias("at", "line")).where(
        ~F.col("line").rlike(ATTRIBUTION)).select(
        *keys, "at", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", MARKS, ""), r"\s+", " "))).alias("words"))
    order = Window.partitionBy(*keys).orderBy("at", "level", "words")
    starts = (F.col("words") == "") | (F.lag("level", 1, -1).over(order) != F.col("level"))
    number = F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])
    texts = (lines.withColumn("passage", number).where("words <> ''").groupBy(*keys, "passage", "level")
             .agg(parts.alias("lines")).withColumn("words", F.array_join("lines", " ")).where(F.length("words") >= min_chars))
    pieces = F.filter(F.array_distinct(F.concat("lines", F.split("words", SENTENCE_END))),
                      lambda x: (x != F.col("words")) & (F.length(x) >= max(min_chars, SHORT_CHARS)))
    unit = lambda x, whole: F.struct(F.lit(whole).alias("whole"), (F.length(x) >= SHORT_CHARS).alias("long"),
                                     F.md5(x.cast("binary")).alias("hash"))
    units = F.concat(F.array(unit(F.col("words"), True)), F.transform(pieces, lambda x: unit(x, False)))
    return texts.select(*keys, "level", F.inline(units))


def link_quotations(spark: SparkSession, messages: DataFrame, *, message_id: str = "message_id", sent: str = "sent",
                    text: str = "text", within: Sequence[str] = (), min_chars: int | None = None) -> DataFrame:
    """Add to every message what it answers, and take its quotes out.

    ``message_id`` is an integer and ``sent`` anything that orders messages in time.
    ``within`` names columns, such as a mailing list or subject, that a quote and
    its original share.  Passages under ``min_chars`` characters link nothing; by
    default that is none with ``within`` and the short ones without.  ``text`` is rewritten to the message's own words; new
    columns are ``reply_to`` (a message id, null for a conversation's start) and
    ``conversation_id`` (the smallest message id in it); they replace input columns
    of these names.  Rows come in conversation order, each after what it answers.

    Quotes of unknown text, and of messages that are not older, link nothing.
    Of several quotes the least nested decides, then the latest original.
    Repeated rows are each returned with the same links.  Where rows of one id differ,
    the earliest decides what the message says (then the smallest text).  A null text
    stays null.  A message without an id or time is a conversation by itself.
    """
    run = work_dir(spark, "quotations")
    if min_chars is None:
        min_chars = 1 if within else SHORT_CHARS
    scope = [f"within_{i}" for i in range(len(within))]
    known = messages.where(F.col(message_id).isNotNull() & F.col(sent).isNotNull()).select(
        F.col(message_id).cast("long").alias("message"), F.col(sent).alias("time"), F.col(text).alias("text"),
        *[F.col(c).alias(s) for c, s in zip(within, scope)]).groupBy("message").agg(
        F.min(F.struct("time", F.col("text").isNull().alias("empty"), "text", *scope)).alias("first")).select("message", "first.*")
    passages(known, ["message", "time", *scope], "text", min_chars).write.parquet(f"{run}/passages")
    found = spark.read.parquet(f"{run}/passages")
    (found.where("level = 0 AND long").groupBy(*scope, "hash").agg(F.min(F.struct("time", "message")).alias("original"))
     .write.parquet(f"{run}/originals"))
    originals = spark.read.parquet(f"{run}/originals")
    quotes = found.where("level > 0 AND long").join(originals, [*scope, "hash"]).where("original.time < time")
    # Quotes come before own texts of the same time, so they only see older ones.
    earlier = Window.partitionBy(*scope, "hash").orderBy("time", F.col("level") == 0, "message").rowsBetween(
        Window.unboundedPreceding, 0)
    said = F.last(F.when(F.col("level") == 0, F.struct("time", "message")), ignorenulls=True).over(earlier)
    short = found.where("NOT long").withColumn("original", said).where("level > 0 AND original IS NOT NULL")
    columns = ["message", "level", "long", "whole", "original"]
    (quotes.select(columns).union(short.select(columns)).groupBy("message")
     .agg(F.max(F.struct(-F.col("level"), "long", "whole", "original")).alias("best"))
     .select(F.col("message").alias("answer"), F.col("best.original.message").alias("answered"))
     .write.parquet(f"{run}/replies"))
    replies = spark.read.parquet(f"{run}/replies")
    labels = edge_components(spark, replies.select(F.col("answer").alias("u"), F.col("answered").alias("v")))
    kept = [c for c in messages.columns if c not in ("reply_to", "conversation_id")]
    answer, answered, member, label = (free_name(messages, c) for c in ("answer", "answered", "member", "label"))
    rows = messages.select(*kept).withColumn(text, own_text(F.col(text)))
    return (rows.join(replies.toDF(answer, answered), F.col(message_id) == F.col(answer), "left")
            .join(labels.select("node", "label").toDF(member, label), F.col(message_id) == F.col(member), "left")
            .select(*kept, F.col(answered).alias("reply_to"),
                    F.coalesce(label, F.col(message_id).cast("long")).alias("conversation_id"))
            .repartitionByRange("conversation_id", sent, message_id).sortWithinPartitions("conversation_id", sent, message_id))
