"""Conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .names import free_name
from .storage import store

#: Quote marks at the start of a line, and a line that announces a quotation.
QUOTE_MARKS, ANNOUNCEMENT = r"^(?:[ \t]?>)+", r"(?i)^.{0,200}\b(?:wrote|writes):\s*$"
BLOCK_NUMBERS = 1000  # message numbers searched together for the writer of a passage


def _lines(text: Column) -> Column:
    """Lines with their quote level; a line that only announces a quotation has level -1."""
    split = F.split(F.coalesce(text, F.lit("")), "\n")
    marks = lambda line: F.regexp_extract(line, QUOTE_MARKS, 0)
    own = lambda line, i: line.rlike(ANNOUNCEMENT) & F.coalesce(F.get(split, i + 1).rlike(QUOTE_MARKS), F.lit(False))
    return F.transform(split, lambda line, i: F.struct(
        F.when(own(line, i), -1).otherwise(F.length(F.regexp_replace(marks(line), r"[^>]", ""))).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS, "").alias("text")))


def link_quotations(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Find which message each one answers, from the passages it quotes, and take the quotations out.

    Messages of a ``group_col`` (a mailing list, an inbox, a conversation) are
    numbered by ``order_col``. A passage is a line, compared without quote marks,
    case and extra white space; its original is the latest earlier message that
    wrote it unquoted. A message answers the earlier message from which it quotes most
    characters, counting only passages at the lowest quote level that leads to
    any; of equal ones the latest.

    Returns ``messages`` with the unquoted part in ``text_col`` and with
    ``reply_to`` (that message's number, or null), ``thread`` (the number of the
    message that began the exchange) and ``depth`` (replies between the two), which
    replace columns of these names. Sorted by group, thread, depth and number, every
    message follows the one it answers. A null text becomes empty. Rows that share
    a number count as one message; rows without a group or a number stand alone,
    their thread being their own number.
    """
    rows = messages.drop("reply_to", "thread", "depth")
    numbered = rows.where(F.col(group_col).isNotNull() & F.col(order_col).isNotNull())
    plain = F.lower(F.trim(F.regexp_replace("line.text", r"\s+", " ")))
    passages = store(numbered.select(F.col(group_col).alias("g"), F.col(order_col).alias("n"), F.explode(_lines(F.col(text_col))).alias("line"))
                     .select("g", "n", "line.level", plain.alias("passage"))
                     .where("level >= 0 AND passage != ''")
                     .select("g", "n", "level", F.sha1("passage").alias("passage"), F.length("passage").alias("size")), "passages")

    # The last writer so far, within a block of numbers and then from the blocks before it, so that no task holds a frequent passage.
    # Of one message, quotations come before what it wrote.
    block = F.floor(F.col("n") / BLOCK_NUMBERS) if isinstance(passages.schema["n"].dataType, NumericType) else F.lit(0)
    written = F.max(F.when(F.col("level") == 0, F.col("n")))
    blocked = passages.groupBy("g", "passage", block.alias("block"), "n", "level").agg(F.sum("size").alias("size"))
    within = Window.partitionBy("g", "passage", "block").orderBy("n", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("g", "passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocked.groupBy("g", "passage", "block").agg(written.alias("last")).withColumn("carried", F.max("last").over(earlier)).where("carried IS NOT NULL")
    quoted = (blocked.withColumn("latest", written.over(within)).where("level > 0")
              .join(carried.select("g", "passage", "block", "carried"), ["g", "passage", "block"], "left")
              .withColumn("original", F.coalesce("latest", "carried")).where("original IS NOT NULL"))
    sizes = quoted.groupBy("g", "n", "level", "original").agg(F.sum("size").alias("size"))
    answers = sizes.groupBy("g", "n").agg(F.max(F.struct(-F.col("level"), "size", "original")).alias("best")).select(
        "g", "n", F.col("best.original").alias("reply_to"))

    # Each pass doubles the distance to the message that an open row points at.
    paths = store(answers.select("g", "n", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).cast("bigint").alias("depth"),
                                 F.lit(True).alias("open")), "reply-paths")
    while not paths.where("open").isEmpty():
        above = paths.select("g", F.col("n").alias("thread"), F.col("thread").alias("up"), F.col("depth").alias("more"))
        moved = paths.where("open").join(above, ["g", "thread"], "left").select(
            "g", "n", "reply_to", F.coalesce("up", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("up").isNotNull().alias("open"))
        paths = store(paths.where("NOT open").union(moved), "reply-paths")

    kept = F.array_join(F.transform(F.filter(_lines(F.col(text_col)), lambda line: line["level"] == 0), lambda line: line["text"]), "\n")
    group, number = free_name(rows, "group"), free_name(rows, "number")
    found = paths.drop("open").withColumnsRenamed({"g": group, "n": number})
    joined = rows.join(found, (F.col(group_col) == F.col(group)) & (F.col(order_col) == F.col(number)), "left")
    return joined.withColumns({text_col: F.rtrim(kept), "thread": F.coalesce("thread", order_col), "depth": F.coalesce("depth", F.lit(0).cast("bigint"))}).select(
        *rows.columns, "reply_to", "thread", "depth")
