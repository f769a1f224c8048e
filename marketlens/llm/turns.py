"""Conversation structure repair: the cheapest edits that leave an optional system turn and whole exchanges.

Every conversation is searched depth-first for its cheapest edits, with an explicit stack. A bound on what the
remaining turns must cost at least, found backwards as if the conversation could end anywhere, cuts branches that can't
beat the best repair so far. A table of the least cost at which each place was reached cuts prefixes that are worse than
an earlier one. Branches are taken in the order of their letters, so of equally cheap repairs the one whose letters
come first is found first, and the search ends when no branch is left.

The search sees one letter for each turn. Texts stay in the table and meet their edits in a join.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
START, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation ends with so far
ROLES = {USER: "user", ASSISTANT: "assistant"}
EDITS = "cost long, edits array<struct<edit: string, place: int, role: string>>"


def _moves(code: str, last: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at a turn, by letter: letter, turns passed, what the conversation then ends with, cost.

    ``code`` is the turn's role by its first letter, upper-case if it is truncated; ``x`` if it must go; empty at the end.
    """
    then = ASSISTANT if last == USER else USER
    insert = ("I", 0, then, INSERT)
    if not code:
        return [insert]
    moves = [("D", 1, last, DELETE), insert]
    if code != "x":
        extra = TRUNCATED * (not code.islower())
        role = code.lower()
        if role == "s" and last == START:
            moves.append(("K", 1, SYSTEM, extra))
        elif role == "ua"[then - USER]:
            moves.append(("K", 1, then, extra))
        moves.append(("R", 1, then, REROLE + extra))
    return moves


def _bounds(codes: str) -> list[list[int]]:
    """For each turn and each last role, the least that the turns from there on cost if any end would do."""
    bounds = [[0] * 4]
    for code in reversed(codes):
        after = bounds[-1]
        least = [min(cost + after[then] for _, passed, then, cost in _moves(code, last) if passed) for last in range(4)]
        for _ in range(2):  # up to two inserted turns can help
            least = [min(least[last], INSERT + least[ASSISTANT if last == USER else USER]) for last in range(4)]
        bounds.append(least)
    return bounds[::-1]


@lru_cache(10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and its edits: K keeps a turn, R gives it another role, D deletes it, I inserts one."""
    bounds, size = _bounds(codes), len(codes)
    place, last, limit = 0, START, 0
    while place < size or last not in (START, ASSISTANT):  # a first repair: always the most promising edit
        _, passed, last, cost = min(_moves(codes[place:place + 1], last), key=lambda m: (m[3] + bounds[place + m[1]][m[2]], -m[1]))
        place, limit = place + passed, limit + cost

    best, path, reached = (limit, ""), [], {}
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, last, cost, depth, letter = stack.pop()
        path[depth:] = letter
        if cost + bounds[place][last] > limit or reached.get((place, last), limit + 1) <= cost:
            continue
        reached[place, last] = cost
        if place == size and last in (START, ASSISTANT):
            best, limit = (cost, "".join(path)), cost - 1
            continue
        for letter, passed, then, more in reversed(_moves(codes[place:place + 1], last)):
            stack.append((place + passed, then, cost + more, len(path), letter))
    return best


def _edits(codes: pd.Series) -> pd.DataFrame:
    rows = []
    for code in codes:
        cost, letters = cheapest_edits(code)
        place, last, edits = 0, START, []
        for letter in letters:
            place += letter != "I"
            if letter == "K" and code[place - 1] in "sS":
                last = SYSTEM
            elif letter != "D":
                last = ASSISTANT if last == USER else USER
            edits.append({"edit": letter, "place": None if letter == "I" else place, "role": ROLES[last] if letter in "IR" else None})
        rows.append((cost, edits))
    return pd.DataFrame(rows, columns=["cost", "edits"])


def find_faults(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its ``place`` in the conversation and its ``fault``: blank, duplicate, truncated or null.

    Columns: conversation (a struct of the key, so that null is a conversation too), turn, role, text, place, fault,
    ``jump`` (the turn number is new) and ``illegal`` (its role can't follow the one before).
    """
    blank = F.lit(" ")
    rows = turns.select(F.struct(F.col(key).alias("key")).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    rows = rows.select("*", F.row_number().over(order).alias("place"), (~pair.isin("su", "ua", "au")).alias("illegal"),
                       (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("jump"))
    return rows.withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
                           .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation of ``find_faults``: its faults, and the cheapest edits that repair it.

    Columns: conversation, gaps (missing turn numbers), blank, duplicate, truncated, illegal, cost, and ``edits``: the letter,
    the ``place`` of the turn it is about (null for an inserted one), and the new ``role`` if it gets one.

    A repaired conversation is empty, or has at most one system turn, at the start, and then pairs of a user and an
    assistant turn. Keeping a turn is free, another role costs 2, deleting it 3, inserting an empty one 2; a truncated turn
    that stays costs 1 more. Blank and duplicate turns must go. Roles are told by their first letter.
    """
    first = F.lower(F.substring("role", 1, 1))
    first = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), first).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(first)).otherwise(first)
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x["code"]), "")
    count = lambda is_one: F.count(F.when(is_one, 1))
    found = faults.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("jump")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")], count(F.col("illegal")).alias("illegal"), codes.alias("codes"))
    return found.withColumn("repair", F.pandas_udf(_edits, EDITS)("codes")).select("*", "repair.*").drop("codes", "repair")


def repaired_turns(faults: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that are left, in order of ``step``: conversation, step, edit, turn, role, text. Inserted ones have no turn number."""
    edits = plan.select(F.col("conversation").alias("of"), F.posexplode("edits").alias("step", "edit")).where("edit.edit != 'D'")
    old = faults.select("conversation", "place", "turn", "role", "text")
    rows = edits.join(old, (F.col("of") == F.col("conversation")) & (F.col("edit.place") == F.col("place")), "left")
    return rows.select(F.col("of").alias("conversation"), "step", "edit.edit", "turn", F.coalesce("edit.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
