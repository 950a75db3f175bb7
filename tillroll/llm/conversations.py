"""Repairing damaged conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns in alternation. Turns can be kept, given another role or
deleted, and empty turns can be inserted. All ways to do so form a lattice: a
node is a place between two turns and the role spoken last, an arc is an edit
with a small whole cost.

The cheapest way is found by the auction algorithm for shortest paths. Every
node has a price, at first zero. A path grows from its origin over the arc that
is cheapest with the price of the node behind it. Where the price of the path's
last node is lower than that, it is raised and the path gives the node up. Once
a path meets nodes with final prices its own are final too, so origins are taken
from the last turn to the first. With final prices, an arc lies on a cheapest
path if its cost is the difference of the prices at its ends. Among such arcs
the one whose letter comes first is followed.

Long conversations are cut into parts that are priced at the same time. A part
is summed up by its costs from each role to each role, from which follow the
prices behind every part, and then the way through all of them. Neither a part
nor a list of parts is longer than about the square root of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import sequence_rows
from tillroll.session import write_intermediate

SHORTEST_PART = 1024
# Roles spoken last: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
# Empty turns still to be inserted at the end of a conversation.
OPEN_TURNS = (0, 2, 1, 0)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAR = 1 << 40
MUST_GO = "x"


def edits_at(code: str, last: int) -> list[tuple[str, int, int, bool]]:
    """Edits before or of a turn after role ``last``: letter, cost, role spoken then, whether the turn is passed.

    ``code`` is the turn's initial, or ``-`` for other roles, as a capital or
    ``_`` if its text is truncated, and ``x`` if it must be deleted.
    """
    found = [("D", DELETE, last, True), ("I", INSERT, NEXT[last], False)]
    if code != MUST_GO:
        late = TRUNCATED if code in "SUA_" else 0
        if code in "sS" and last == START:
            found.append(("K", late, SYSTEM, True))
        if code in ("uU", "aA")[NEXT[last] == ASSISTANT]:
            found.append(("K", late, NEXT[last], True))
        found.append(("R", REROLE + late, NEXT[last], True))
    return found


def prices_before(code: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Final prices of the four nodes before a turn, given those behind it."""
    prices, final = [0] * 4, set()
    if min(behind[USER], behind[ASSISTANT]) >= FAR:
        # These two lead only to each other and onwards, so they would raise each other for ever.
        prices[USER] = prices[ASSISTANT] = FAR
        final = {USER, ASSISTANT}
    for origin in range(4):
        path = [] if origin in final else [origin]
        while path:
            node = path[-1]
            cost, to, passed = min(
                (min(FAR, cost + (behind if passed else prices)[to]), to, passed)
                for _, cost, to, passed in edits_at(code, node)
            )
            if prices[node] < cost:
                prices[node] = cost
                path = path[:-1] or path
            elif passed or to in final:
                final.update(path)
                path = []
            else:
                path.append(to)
    return tuple(prices)


class Pricing:
    """Prices along parts of conversations; remembers those of equal turns."""

    def __init__(self):
        self.known: dict[tuple, tuple[int, ...]] = {}

    def columns(self, codes: str, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
        """Prices before every turn and, last, behind the part; relative to the least price behind it."""
        found = [behind]
        for code in reversed(codes):
            least = min(found[-1])
            key = code, tuple(p if p >= FAR else p - least for p in found[-1])
            if key not in self.known:
                self.known[key] = prices_before(*key)
            found.append(tuple(p if p >= FAR else p + least for p in self.known[key]))
        return found[::-1]

    def crossing(self, codes: str) -> list[int]:
        """Costs of crossing a part from each role (slow) to each role (fast)."""
        ends = [self.columns(codes, tuple(0 if e == end else FAR for e in range(4)))[0] for end in range(4)]
        return [ends[end][start] for start in range(4) for end in range(4)]

    def way(self, codes: str, behind: tuple[int, ...], last: int) -> tuple[list[tuple[str, int, int, int]], int]:
        """First of the cheapest ways in letter order: (letter, cost, role, turn) of every edit; and the last role."""
        prices, at, found = self.columns(codes, behind), 0, []
        while at < len(codes):
            for letter, cost, to, passed in sorted(edits_at(codes[at], last)):
                if prices[at][last] == cost + prices[at + passed][to]:
                    found.append((letter, cost, to, at))
                    last, at = to, at + passed
                    break
        return found, last


def prices_behind(crossings: list[list[int]]) -> list[list[int]]:
    """Prices behind every part of a conversation from the costs of crossing each."""
    found = [[INSERT * turns for turns in OPEN_TURNS]]
    for costs in crossings[:0:-1]:
        found.append([min(costs[4 * start + end] + found[-1][end] for end in range(4)) for start in range(4)])
    return found[::-1]


def _crossing(codes: Column) -> Column:
    @F.pandas_udf("array<long>")
    def priced(parts: pd.Series) -> pd.Series:
        pricing = Pricing()
        return parts.map(pricing.crossing)

    return priced(codes)


def _prices_behind(crossings: Column) -> Column:
    @F.pandas_udf("array<array<long>>")
    def priced(lists: pd.Series) -> pd.Series:
        return lists.map(prices_behind)

    return priced(crossings)


def _last_roles(codes: Column, behind: Column) -> Column:
    """Role spoken last in a part for each role spoken last before it."""

    @F.pandas_udf("array<int>")
    def followed(parts: pd.Series, prices: pd.Series) -> pd.Series:
        pricing = Pricing()
        return pd.Series([[pricing.way(c, tuple(p), s)[1] for s in range(4)] for c, p in zip(parts, prices)], dtype=object)

    return followed(codes, behind)


def _edits(codes: Column, behind: Column, last: Column, ends: Column) -> Column:
    @F.pandas_udf("array<struct<edit:string,cost:int,role:string,turn:int>>")
    def followed(parts: pd.Series, prices: pd.Series, lasts: pd.Series, ending: pd.Series) -> pd.Series:
        pricing, found = Pricing(), []
        for part, price, start, end in zip(parts, prices, lasts, ending):
            way, role = pricing.way(part, tuple(price), start)
            for _ in range(OPEN_TURNS[role] if end else 0):
                role = NEXT[role]
                way.append(("I", INSERT, role, len(part)))
            found.append([
                {"edit": letter, "cost": cost, "role": ROLES[to] if letter in "IR" else None, "turn": turn}
                for letter, cost, to, turn in way
            ])
        return pd.Series(found, dtype=object)

    return followed(codes, behind, last, ends)


def number_turns(
    turns: DataFrame, conversation_column: str, turn_column: str, role_column: str, text_column: str
) -> DataFrame:
    """Turns of all conversations numbered in order (``place``), each with its first fault (``fault``)."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" "))
    placed = write_intermediate(
        sequence_rows(
            turns.where(F.col(conversation_column).isNotNull()).select(
                F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
                filled(role_column).alias("role"), filled(text_column).alias("text"),
            ),
            ["conversation", F.col("turn").asc_nulls_first(), "role", "text"], name="place",
        ),
        "conversation-turns",
    )
    visible = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said")
    first = placed.where(visible).groupBy("conversation", said).agg(F.min("place").alias("place"))
    fault = (
        F.when(~visible, "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return write_intermediate(
        placed.join(first.select("place", F.lit(True).alias("first")), "place", "left")
        .withColumn("fault", fault).drop("first"),
        "conversation-faults",
    )


def cheapest_edits(numbered: DataFrame) -> DataFrame:
    """Edits of numbered turns: conversation, part, step, edit, cost, role (new ones only) and place (of the turn)."""
    size = max(SHORTEST_PART, isqrt(numbered.count()))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.translate(F.upper(initial), "-", "_")).otherwise(initial)
    )
    in_order = F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))
    parts = write_intermediate(
        numbered.groupBy("conversation", F.floor(F.col("place") / size).alias("part"))
        .agg(F.min("place").alias("start"), F.array_join(in_order["code"], "").alias("codes"))
        .withColumn("crossing", _crossing(F.col("codes"))),
        "conversation-parts",
    )
    listed = lambda *columns: F.sort_array(F.collect_list(F.struct("part", *columns))).alias("parts")
    lists = parts.groupBy("conversation").agg(listed("crossing"))
    behind = lists.select(
        "conversation", F.explode(F.arrays_zip(
            F.col("parts.part").alias("part"), _prices_behind(F.col("parts.crossing")).alias("behind"))).alias("x"),
        F.element_at("parts.part", -1).alias("last_part"),
    ).select("conversation", "x.part", "x.behind", "last_part")
    priced = write_intermediate(
        parts.drop("crossing").join(behind, ["conversation", "part"])
        .withColumn("last_roles", _last_roles(F.col("codes"), F.col("behind"))),
        "conversation-prices",
    )
    # The role spoken before each part: that before the first is none, and each part maps it on.
    onwards = F.aggregate(
        "parts", F.array(F.lit(START)),
        lambda roles, part: F.concat(roles, F.array(F.get(part["last_roles"], F.element_at(roles, -1)))),
    )
    before = (
        priced.groupBy("conversation").agg(listed("last_roles"))
        .select("conversation", F.explode(F.arrays_zip(
            F.col("parts.part").alias("part"), F.slice(onwards, 1, F.size("parts")).alias("before"))).alias("x"))
        .select("conversation", "x.part", "x.before")
    )
    edits = _edits(F.col("codes"), F.col("behind"), F.col("before"), F.col("part") == F.col("last_part"))
    return (
        priced.join(before, ["conversation", "part"])
        .select("conversation", "part", "start", F.posexplode(edits).alias("step", "x"))
        .select("conversation", "part", "step", "x.edit", "x.cost", "x.role",
                F.when(F.col("x.edit") != "I", F.col("start") + F.col("x.turn")).alias("place"))
    )


def _repaired(numbered: DataFrame) -> DataFrame:
    edits = cheapest_edits(numbered).withColumnRenamed("role", "new_role")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return write_intermediate(
        edits.join(numbered.select("place", "turn", "role", "text"), "place", "left").select(
            "conversation", "part", "step", "edit", "cost", "turn", F.coalesce("new_role", "role").alias("role"), text.alias("text")
        ),
        "conversation-edits",
    )


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repaired conversations, one row per edit.

    Returns the conversation, ``part`` and ``step`` (which give the order),
    ``edit`` (K kept, R given another role, D deleted, I inserted), ``cost``
    (without that of a truncated text), and the turn, role and text as they are
    after the edit; those of deleted turns are as they were. Leave out edits D
    to get the conversations themselves.

    Turns are taken in order, those without a number first, ties by role and
    text. Blank turns and those that repeat an earlier role and text are always
    deleted. Roles are told apart by their initials; turns with other roles than
    system, user and assistant get one or go. Null roles and texts are taken as
    one space. Rows without a conversation are left out. Other columns are not
    read.
    """
    numbered = number_turns(turns, conversation_column, turn_column, role_column, text_column)
    return _repaired(numbered).withColumnsRenamed({"conversation": conversation_column, "turn": turn_column, "role": role_column, "text": text_column})


def _summed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost, edit letters and digest of each conversation, from edits in order."""
    now, cost, letters, digest = None, 0, [], None
    done = lambda: {"conversation": now, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}
    for batch in batches:
        found = []
        for conversation, edit, price, role, text in batch[["conversation", "edit", "cost", "role", "text"]].itertuples(index=False):
            if digest is None or conversation != now:
                if digest:
                    found.append(done())
                now, cost, letters, digest, empty = conversation, 0, [], hashlib.sha256(), True
            cost += price
            letters.append(edit)
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "replace"))
                empty = False
        if found:
            yield pd.DataFrame(found)
    if digest:
        yield pd.DataFrame([done()])


def conversation_report(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults of every conversation and what its cheapest repair does.

    Returns per conversation ``gaps`` (numbers missing between its first and
    last turn), the turns that are ``blank``, ``duplicate`` or ``truncated``
    (each by its first fault), ``illegal`` (neighbouring turns whose roles may
    not follow each other), ``cost`` (edits, and kept truncated texts),
    ``audit`` (letters of the edits) and ``repaired_sha256`` (digest of the
    repaired conversation as ``role:text`` lines). Such a digest has to be taken
    in order, so the edits of one conversation pass through one task, as a
    stream. Otherwise as in ``repair_conversations``.
    """
    numbered = number_turns(turns, conversation_column, turn_column, role_column, text_column)
    edits = _repaired(numbered).repartition("conversation").sortWithinPartitions("conversation", "part", "step")
    kind = numbered.schema["conversation"].dataType.simpleString()
    repaired = edits.mapInPandas(_summed_up, f"conversation {kind}, cost long, audit string, repaired_sha256 string")

    roles = numbered.select("conversation", "place", F.substring("role", 1, 1).alias("initial"))
    after = roles.select("conversation", (F.col("place") - 1).alias("place"), F.col("initial").alias("following"))
    follows = F.concat("initial", "following").isin("su", "ua", "au")
    illegal = roles.join(after, ["conversation", "place"]).where(~follows).groupBy("conversation").agg(F.count(F.lit(1)).alias("illegal"))
    kinds = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = numbered.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *kinds)
    return reduce(lambda a, b: a.join(b, "conversation", "left"), (counts, illegal, repaired)).select(
        F.col("conversation").alias(conversation_column), "gaps", "blank", "duplicate", "truncated",
        F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "audit", "repaired_sha256",
    )
