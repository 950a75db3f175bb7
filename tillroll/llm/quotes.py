"""Conversations without quotations, ordered by who replies to whom.

Mail and forum messages repeat what they answer in lines marked with ``>``,
once per level. Each run of lines of one level is a quoted passage. Its text
without marks, case and spacing is hashed as a whole and looked up among the
unquoted passages of earlier messages of the same conversation. Passages that
nobody wrote as a whole, such as shortened ones, are looked up line by line. The
message that explains most of the least deeply quoted lines is the one replied to.

All steps are DataFrame operations. Lines meet by conversation and hash, and
each place of a line is read once, never paired with all others. Where the order
of messages counts, rows are cut into ranges of that order, and each range gets
what the ranges before it hand on. A conversation that holds a third of all
messages is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_intermediate

MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    """How many ``>`` marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", ""))


def normalised(line: Column) -> Column:
    """Text of a line without quote marks, in lower case and with single spaces."""
    return F.btrim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def _passages(lines: Column) -> Column:
    """Runs of lines of one level, from an array of lines with ``place``, ``level`` and ``said``."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda i: (i == 0) | (F.get(lines, i)["level"] != F.get(lines, F.greatest(i - 1, F.lit(0)))["level"]),
    )
    ends = F.concat(F.slice(starts, 2, F.size(lines)), F.array(F.size(lines)))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]))


def message_lines(messages: DataFrame) -> DataFrame:
    """Lines with words of each message: conversation, turn, place, level, hash, and hash of the whole passage."""
    lines = F.filter(
        F.transform(
            F.split("text", "\r?\n"),
            lambda line, i: F.struct(i.alias("place"), quote_level(line).alias("level"), normalised(line).alias("said")),
        ),
        lambda line: line["said"] != "",
    )
    # As the only element of an array, the lines are worked out once and not for each place that reads them.
    return (
        messages.select("conv", "turn", F.explode(F.array(lines)).alias("lines"))
        .where(F.size("lines") > 0)
        .select("conv", "turn", F.explode(_passages(F.col("lines"))).alias("lines"))
        .select("conv", "turn", F.xxhash64(F.array_join("lines.said", " ")).alias("passage"), F.explode("lines").alias("line"))
        .select("conv", "turn", "line.place", "line.level", F.xxhash64("line.said").alias("hash"), "passage")
    )


def _in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """Rows written in ranges of ``order``, numbered in ``_part``; rows that tie in it share a range."""
    return write_intermediate(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")


def _with_earlier_ranges(
    ranges: DataFrame, keys: list[str], measure: Column, combine: Callable[[str], Column], name: str
) -> DataFrame:
    """Add ``name``: ``measure`` of the same group combined over all earlier ranges, null if there are none.

    Only the first group of a range can have begun before it, so what is handed
    on has at most one row per range.
    """
    there = [f"_{k}" for k in keys]
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, there)])
    begun = ranges.groupBy("_part").agg(F.min(F.struct(*keys)).alias("key")).select("key.*").distinct().toDF(*there)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        ranges.join(F.broadcast(begun), same, "left_semi")
        .groupBy("_part", *keys).agg(measure.alias("_measure"))
        .select("_part", *keys, combine("_measure").over(before).alias(name))
        .where(F.col(name).isNotNull())
        .toDF("_to", *there, name)
    )
    return ranges.join(F.broadcast(handed_on), (F.col("_part") == F.col("_to")) & same, "left").drop("_to", *there)


def _credited(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the latest earlier turn of the conversation with an unquoted line of the same ``key``."""
    said = F.max(F.when(F.col("level") == 0, F.col("turn")))
    earlier = Window.partitionBy("_part", "conv", key).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    ranges = _in_ranges(lines, "conv", key, "turn")
    return (
        _with_earlier_ranges(ranges, ["conv", key], said, F.max, "_before")
        .withColumn(name, F.coalesce(said.over(earlier), "_before"))
        .drop("_part", "_before")
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """The message each one replies to: conv, turn, ``parent`` and the number of ``quoted`` lines found in it."""
    lines = write_intermediate(
        message_lines(messages.where(F.col("conv").isNotNull() & F.col("turn").isNotNull())), "message-lines"
    )
    # A passage is credited to the latest earlier message that wrote all of it, or else each line to the latest that said it.
    by_passage = _credited(lines, "passage", "_wrote")
    credited = (
        _credited(by_passage, "hash", "_said")
        .withColumn("parent", F.coalesce("_wrote", "_said"))
        .where((F.col("level") > 0) & F.col("parent").isNotNull())
    )
    # The first quote level was written by the message replied to; deeper ones only pass through it.
    fit = F.struct("level", (-F.col("quoted")).alias("fewer"), (-F.col("parent")).alias("older"))
    best = (
        credited.groupBy("conv", "turn", "level", "parent").agg(F.count_distinct("place").alias("quoted"))
        .groupBy("conv", "turn").agg(F.min(fit).alias("best"))
    )
    return best.select("conv", "turn", (-F.col("best.older")).alias("parent"), (-F.col("best.fewer")).alias("quoted"))


def unquoted(text: Column) -> Column:
    """Text without quoted lines and without blank lines at either end."""
    own = F.filter(F.split(text, "\r?\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def link_quotations(
    messages: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Rebuild conversations from messages that quote each other.

    Returns one row per message: conversation, turn, role, ``text`` without
    quotations, ``reply_to`` (turn of the message answered, null if it quotes
    nothing known), ``quoted_lines`` found there, ``thread`` (turn of the
    message that started the chain of replies), ``depth`` in that chain, and
    ``position`` from 1 in the order of reading: threads by their start, then
    message by message, always after the one replied to.

    A passage written more than once is credited to the latest message that wrote
    it, and so is a line of a passage that no message wrote as a whole.
    A null or empty text stays and quotes nothing; a message that only quotes
    has an empty text. Rows without a conversation or turn are never linked.
    Repeated rows are kept. Other columns are not read.
    """
    messages = messages.select(
        F.col(conversation_column).alias("conv"), F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"), F.col(text_column).alias("text"),
    )
    links = write_intermediate(reply_links(messages), "reply-links")
    # Every round doubles how far each message sees up its chain of replies.
    chains = links.select("conv", "turn", F.col("parent").alias("up"), F.lit(1).alias("depth"))
    while True:
        chains = write_intermediate(chains, "reply-chains")
        above = chains.select("conv", F.col("turn").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        further = chains.join(above, ["conv", "up"])
        if further.isEmpty():
            break
        chains = chains.join(above, ["conv", "up"], "left").select(
            "conv", "turn", F.coalesce("_up", "up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")
        )
    threads = links.join(chains, ["conv", "turn"])
    turns = (
        messages.groupBy("conv", "turn").agg(F.count(F.lit(1)).alias("rows")).join(threads, ["conv", "turn"], "left")
        .select(
            "conv", "turn", "rows", F.col("parent").alias("reply_to"), F.coalesce("quoted", F.lit(0)).alias("quoted_lines"),
            F.coalesce("up", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
        )
    )
    # Turns are put in order without their texts; a message then takes its place among the rows of its turn.
    before = Window.partitionBy("_part", "conv").orderBy("thread", "turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = _with_earlier_ranges(_in_ranges(turns, "conv", "thread", "turn"), ["conv"], F.sum("rows"), F.sum, "_earlier").select(
        F.struct("conv", "turn").alias("key"), "reply_to", "quoted_lines", "thread", "depth",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_before"),
    )
    # A struct as the key also joins rows without a conversation or turn.
    in_turn = F.row_number().over(Window.partitionBy("key").orderBy("role", "text"))
    return (
        messages.select(F.struct("conv", "turn").alias("key"), "role", "text").join(placed, "key")
        .withColumn("position", F.col("_before") + in_turn)
        .select(
            F.col("key.conv").alias(conversation_column), F.col("key.turn").alias(turn_column), F.col("role").alias(role_column),
            unquoted(F.col("text")).alias(text_column), "reply_to", "quoted_lines", "thread", "depth", "position",
        )
    )
